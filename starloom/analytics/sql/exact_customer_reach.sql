-- The exact numbers that the reach sketches estimate.
-- uses: sales_lines, product_members
SELECT origin, category, coalesce(s.period, 'ALL') AS period, count(*) AS sale_lines,
       count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders
FROM sales_lines s JOIN product_members USING (origin, product_id)
GROUP BY origin, category, ROLLUP (s.period)
