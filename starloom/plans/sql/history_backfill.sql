-- uses: scd2_product_history, scd2_customer_history, sales_lines
SELECT 'product' AS dimension, h.origin, h.product_id AS member_id, version, valid_from, valid_to,
       is_current, count(net) AS sale_lines, coalesce(sum(net), 0)::DECIMAL(24, 2) AS revenue
FROM scd2_product_history h
LEFT JOIN sales_lines s ON s.origin = h.origin AND s.product_id = h.product_id
                       AND sale_date BETWEEN valid_from AND coalesce(valid_to, 'infinity')
GROUP BY ALL
UNION ALL
SELECT 'customer', h.origin, h.customer_id, version, valid_from, valid_to, is_current, count(net),
       coalesce(sum(net), 0)::DECIMAL(24, 2)
FROM scd2_customer_history h
LEFT JOIN sales_lines s ON s.origin = h.origin AND s.customer_id = h.customer_id
                       AND sale_date BETWEEN valid_from AND coalesce(valid_to, 'infinity')
GROUP BY ALL
