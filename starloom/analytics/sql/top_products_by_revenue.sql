-- uses: sales_lines, product_members
SELECT (row_number() OVER (ORDER BY sum(net) DESC, product_name, category, origin))::INT AS place,
       product_name, category, origin, sum(quantity)::BIGINT AS units,
       sum(net)::DECIMAL(24, 2) AS revenue
FROM sales_lines JOIN product_members USING (origin, product_id)
GROUP BY product_name, category, origin
QUALIFY place <= 10
