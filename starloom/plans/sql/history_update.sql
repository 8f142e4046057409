-- uses: updated_product_versions, updated_customer_versions, sales_lines
SELECT 'product' AS dimension, v.origin, version, is_current,
       count(DISTINCT v.product_id) AS members, count(net) AS sale_lines,
       coalesce(sum(net), 0)::DECIMAL(24, 2) AS revenue
FROM updated_product_versions v
LEFT JOIN sales_lines s ON version = 1 AND s.origin = v.origin AND s.product_id = v.product_id
GROUP BY ALL
UNION ALL
SELECT 'customer', v.origin, version, is_current, count(DISTINCT v.customer_id), count(net),
       coalesce(sum(net), 0)::DECIMAL(24, 2)
FROM updated_customer_versions v
LEFT JOIN sales_lines s ON version = 1 AND s.origin = v.origin AND s.customer_id = v.customer_id
GROUP BY ALL
