WITH targets AS (
    SELECT 'sale' AS target, id_venda AS id FROM vendas
    UNION SELECT origem, id_produto FROM produtos
    UNION SELECT 'person', id_pessoa FROM pessoas
    UNION SELECT 'street', id_logradouro FROM logradouros
    UNION SELECT 'order', order_id FROM export_orders
    UNION SELECT entity, master_id FROM export_masters
), used (table_name, column_name, target, ids) AS (
    SELECT 'itens_vendas', 'id_venda', 'sale', list(id_venda) FROM itens_vendas
    UNION ALL SELECT 'itens_vendas', 'id_produto', 'RETAIL', list(id_produto) FROM itens_vendas
    UNION ALL SELECT 'itens_compras', 'id_produto', 'RETAIL', list(id_produto) FROM itens_compras
    UNION ALL SELECT 'itens_compras', 'id_pessoa', 'person', list(id_pessoa) FROM itens_compras
    UNION ALL SELECT 'vendas', 'id_pessoa', 'person', list(id_pessoa) FROM vendas
    UNION ALL SELECT 'enderecos', 'id_pessoa', 'person', list(id_pessoa) FROM enderecos
    UNION ALL SELECT 'enderecos', 'id_logradouro', 'street', list(id_logradouro) FROM enderecos
    UNION ALL SELECT 'order_details', 'order_id', 'order', list(order_id) FROM order_details
    UNION ALL SELECT 'order_details', 'product_id', 'EXPORT', list(product_id) FROM order_details
    UNION ALL SELECT 'export_orders', 'customer_id', 'customer', list(customer_id)
              FROM export_orders
    UNION ALL SELECT 'export_orders', 'employee_id', 'employee', list(employee_id)
              FROM export_orders
    UNION ALL SELECT 'export_orders', 'ship_via', 'shipper', list(ship_via) FROM export_orders
), dangling AS (
    SELECT table_name, column_name, count(id) AS orphans, count(DISTINCT id) AS orphan_keys
    FROM (SELECT table_name, column_name, target, unnest(ids) AS id FROM used)
    ANTI JOIN targets USING (target, id)
    GROUP BY ALL
)
SELECT table_name, column_name, coalesce(len(ids), 0) AS checked,
       coalesce(len(ids) - list_count(ids), 0) AS null_keys, coalesce(orphans, 0) AS orphans,
       coalesce(orphan_keys, 0) AS orphan_keys
FROM used LEFT JOIN dangling USING (table_name, column_name)
