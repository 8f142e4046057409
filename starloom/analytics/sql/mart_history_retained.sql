-- uses: versioned_sales
SELECT dimension, origin, count(DISTINCT id) AS members,
       count(DISTINCT (id, version)) AS versions_kept,
       count(DISTINCT (id, version)) FILTER (NOT is_current) AS closed_versions,
       count(DISTINCT id) - count(DISTINCT id) FILTER (is_current) AS members_without_current,
       count(*) FILTER (NOT is_current) AS lines_on_closed
FROM (
    SELECT 'product', origin, product_id, product.version, product.is_current FROM versioned_sales
    UNION ALL
    SELECT 'customer', origin, customer_id, buyer.version, buyer.is_current FROM versioned_sales
) lines (dimension, origin, id, version, is_current)
GROUP BY ALL
