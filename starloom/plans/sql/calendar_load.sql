-- uses: calendar_days
SELECT *, coalesce(calendar_date IN (
    SELECT data_venda FROM vendas
    UNION SELECT data_pedido FROM itens_compras
    UNION SELECT order_date FROM export_orders
), false) AS in_use
FROM calendar_days
