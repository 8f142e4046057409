-- uses: versioned_sales, scd2_product_history
SELECT origin, product_id, version, price, is_current, count(net) AS sale_lines,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(net), 0)::DECIMAL(24, 2) AS revenue
FROM scd2_product_history
LEFT JOIN (SELECT *, product.version FROM versioned_sales) USING (origin, product_id, version)
GROUP BY ALL
