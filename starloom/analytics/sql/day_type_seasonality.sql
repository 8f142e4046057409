-- uses: fact_sales_retail, calendar_days
SELECT if(is_holiday, 'FERIADO', if(is_optional_day, 'PONTO FACULTATIVO', 'DIA COMUM')) AS day_type,
       count(DISTINCT date_key) AS selling_days, sum(net)::DECIMAL(24, 2) AS revenue,
       revenue::DOUBLE / selling_days AS revenue_per_day
FROM fact_sales_retail JOIN calendar_days ON date_key = sale_date_key
GROUP BY day_type
