-- uses: sales_lines, calendar_days
SELECT origin, period, year, month, month_name, sum(net)::DECIMAL(24, 2) AS revenue,
       sum(quantity)::BIGINT AS units
FROM sales_lines JOIN calendar_days ON calendar_date = sale_date
GROUP BY ALL
