-- uses: sales_lines, delivery_means
SELECT (SELECT count(*) FROM sales_lines) AS sale_lines,
       (SELECT sum(net) FROM sales_lines)::DECIMAL(24, 2) AS revenue, mean_lead_days, mean_freight
FROM delivery_means WHERE is_overall
