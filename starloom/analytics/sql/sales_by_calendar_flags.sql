-- uses: sales_lines, calendar_days
SELECT origin, period, is_holiday, is_weekend, count(DISTINCT sale_date) AS selling_days,
       count(DISTINCT order_id) AS orders, sum(net)::DECIMAL(24, 2) AS revenue,
       revenue::DOUBLE / selling_days AS revenue_per_day
FROM sales_lines JOIN calendar_days ON calendar_date = sale_date
GROUP BY origin, period, is_holiday, is_weekend
