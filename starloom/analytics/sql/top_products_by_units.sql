-- uses: sales_lines, product_members
SELECT (row_number() OVER (ORDER BY sum(quantity) DESC, product_name, category))::INT AS place,
       product_name, category, sum(quantity)::BIGINT AS units, sum(net)::DECIMAL(24, 2) AS revenue
FROM sales_lines JOIN product_members USING (origin, product_id)
GROUP BY product_name, category
QUALIFY place <= 5
