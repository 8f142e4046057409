WITH results (table_name, checked, rule) AS (
    SELECT 'vendas', count(*), unnest(map_entries(MAP {
        'not_null data_venda': count(*) - count(data_venda),
        'calendar data_venda': count_if(year(data_venda) NOT BETWEEN 1996 AND 2026),
        'calendar data_faturamento': count_if(year(data_faturamento) NOT BETWEEN 1996 AND 2026)}))
    FROM vendas
    UNION ALL
    SELECT 'itens_vendas', count(*), unnest(map_entries(MAP {
        'not_null quantidade': count(*) - count(quantidade),
        'not_null vlr_unitario': count(*) - count(vlr_unitario)}))
    FROM itens_vendas
    UNION ALL
    SELECT 'itens_compras', count(*), unnest(map_entries(MAP {
        'not_null data_pedido': count(*) - count(data_pedido),
        'not_null quantidade': count(*) - count(quantidade),
        'not_null vlr_unitario': count(*) - count(vlr_unitario),
        'calendar data_pedido': count_if(year(data_pedido) NOT BETWEEN 1996 AND 2026),
        'calendar data_entrada': count_if(year(data_entrada) NOT BETWEEN 1996 AND 2026)}))
    FROM itens_compras
    UNION ALL
    SELECT 'export_orders', count(*), unnest(map_entries(MAP {
        'not_null order_date': count(*) - count(order_date),
        'not_null ship_country': count(*) - count(ship_country),
        'length ship_city': count_if(length(ship_city) > 255),
        'length ship_region': count_if(length(ship_region) > 30),
        'calendar order_date': count_if(year(order_date) NOT BETWEEN 1996 AND 2026),
        'calendar shipped_date': count_if(year(shipped_date) NOT BETWEEN 1996 AND 2026)}))
    FROM export_orders
    UNION ALL
    SELECT 'produtos', count(*), unnest(map_entries(MAP {
        'not_null nome': count(*) - count(nome), 'length nome': count_if(length(nome) > 255)}))
    FROM produtos
    UNION ALL
    SELECT 'pessoas', count(*), unnest(map_entries(MAP {
        'length nome': count_if(length(nome) > 255)}))
    FROM pessoas
)
SELECT split_part(rule.key, ' ', 1) AS rule_name, table_name,
       split_part(rule.key, ' ', 2) AS column_name, checked,
       coalesce(rule.value, 0)::BIGINT AS failed
FROM results
