-- One row per fact row and link, with the member that it refers to as text.
-- uses: sales_lines, fact_purchases, fact_deliveries
WITH links AS (
    SELECT 'dm_vendas' AS mart, 'fato_vendas' AS fact, unnest([
        ['sale_date_key', 'dim_tempo', sale_date_key::VARCHAR],
        ['invoice_date_key', 'dim_tempo', invoice_date_key::VARCHAR],
        ['product_sk', 'dim_produto', origin || product_id],
        ['customer_sk', 'dim_cliente', origin || customer_id],
        ['locality_sk', 'dim_localidade',
         if(city_key IS NULL, neighbourhood_id::VARCHAR,
            json_array(country, region, city_key)::VARCHAR)],
        ['seller_sk', 'dim_vendedor', seller_id::VARCHAR]]) AS link
    FROM sales_lines
    UNION ALL
    SELECT 'dm_suprimentos', 'fato_compras', unnest([
        ['order_date_key', 'dim_tempo', order_date_key::VARCHAR],
        ['entry_date_key', 'dim_tempo', entry_date_key::VARCHAR],
        ['product_sk', 'dim_produto', 'RETAIL' || product_id],
        ['supplier_sk', 'dim_fornecedor', 'RETAIL' || supplier_id]])
    FROM fact_purchases
    UNION ALL
    SELECT 'dm_logistica', 'fato_entregas', unnest([
        ['order_date_key', 'dim_tempo', order_date_key::VARCHAR],
        ['ship_date_key', 'dim_tempo', ship_date_key::VARCHAR],
        ['customer_sk', 'dim_cliente', 'EXPORT' || customer_id],
        ['locality_sk', 'dim_localidade',
         if(city_key IS NULL, NULL, json_array(country, region, city_key)::VARCHAR)],
        ['carrier_sk', 'dim_transportadora', carrier_id::VARCHAR]])
    FROM fact_deliveries
)
SELECT mart, fact, link[1] AS column_name, link[2] AS dimension, link[3] AS member FROM links
