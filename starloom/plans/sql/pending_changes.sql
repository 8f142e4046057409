-- uses: updated_product_versions, updated_customer_versions
WITH attributes AS (
    SELECT 'product' AS dimension, origin, product_id AS member_id, version,
           unnest(['product_name', 'category', 'price', 'discontinued']) AS attribute,
           unnest([product_name, category, price::VARCHAR, discontinued::VARCHAR]) AS value
    FROM updated_product_versions
    UNION ALL
    SELECT 'customer', origin, customer_id, version, unnest(['customer_name', 'income_band']),
           unnest([customer_name, income_band])
    FROM updated_customer_versions
)
SELECT dimension, origin, member_id, attribute, a.value AS old_value, b.value AS new_value
FROM attributes a JOIN attributes b USING (dimension, origin, member_id, attribute)
WHERE a.version < b.version AND a.value IS DISTINCT FROM b.value
