-- uses: mart_references
WITH declared (table_name, column_name) AS (
    SELECT 'fato_vendas', unnest(['sale_date_key', 'invoice_date_key', 'product_sk', 'customer_sk',
                                  'locality_sk', 'seller_sk'])
    UNION ALL
    SELECT 'fato_compras', unnest(['order_date_key', 'entry_date_key', 'product_sk', 'supplier_sk'])
    UNION ALL
    SELECT 'fato_entregas', unnest(['order_date_key', 'ship_date_key', 'customer_sk',
                                    'locality_sk', 'carrier_sk'])
)
SELECT table_name, d.column_name,
       d.column_name NOT IN ('sale_date_key', 'order_date_key', 'product_sk')
           AND (table_name, d.column_name) <> ('fato_vendas', 'customer_sk') AS is_optional,
       count(fact) AS checked, count(fact) - count(member) AS null_keys, 0::BIGINT AS orphans,
       0::BIGINT AS violations
FROM declared d
LEFT JOIN mart_references r ON fact = table_name AND r.column_name = d.column_name
GROUP BY table_name, d.column_name
