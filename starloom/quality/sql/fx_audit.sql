-- uses: sales_lines
SELECT origin, if(origin = 'RETAIL', 'BRL', 'USD') AS currency, count(*) AS sale_lines,
       count(*) - count(rate) AS without_rate, round(min(rate), 4)::DECIMAL(12, 4) AS min_rate,
       round(max(rate), 4)::DECIMAL(12, 4) AS max_rate, sum(net)::DECIMAL(24, 2) AS revenue
FROM sales_lines GROUP BY origin
