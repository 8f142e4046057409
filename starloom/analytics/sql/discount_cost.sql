-- uses: sales_lines, product_members
SELECT origin, category, count(*) AS sale_lines,
       count(*) FILTER (s.discount <> 0) AS discounted_lines,
       sum(s.gross)::DECIMAL(24, 2) AS gross, sum(s.discount)::DECIMAL(24, 2) AS discount,
       sum(s.net)::DECIMAL(24, 2) AS net,
       sum(s.discount)::DOUBLE / nullif(sum(s.gross), 0)::DOUBLE AS discount_rate
FROM sales_lines s JOIN product_members USING (origin, product_id)
GROUP BY ALL
