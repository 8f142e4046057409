-- uses: sales_lines
SELECT origin, sale_date, count(*) AS sale_lines, sum(quantity)::BIGINT AS units,
       sum(net)::DECIMAL(24, 2) AS revenue
FROM sales_lines GROUP BY ALL
