-- uses: fact_sales_retail, calendar_days
SELECT weekday, weekday_name, count(DISTINCT date_key) AS selling_days,
       sum(net)::DECIMAL(24, 2) AS revenue, revenue::DOUBLE / selling_days AS revenue_per_day
FROM fact_sales_retail JOIN calendar_days ON date_key = sale_date_key
GROUP BY weekday, weekday_name
