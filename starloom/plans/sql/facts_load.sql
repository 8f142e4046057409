-- uses: fact_sales_retail, fact_sales_export, fact_purchases, fact_deliveries
SELECT * REPLACE (total::DECIMAL(24, 2) AS total)
FROM (
    SELECT 'fato_vendas', 'RETAIL', count(*), sum(net) FROM fact_sales_retail
    UNION ALL SELECT 'fato_vendas', 'EXPORT', count(*), sum(net) FROM fact_sales_export
    UNION ALL SELECT 'fato_compras', 'RETAIL', count(*), sum(gross) FROM fact_purchases
    UNION ALL SELECT 'fato_entregas', 'EXPORT', count(*), sum(freight) FROM fact_deliveries
) census (table_name, origin, row_count, total)
