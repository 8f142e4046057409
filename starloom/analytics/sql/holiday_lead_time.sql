-- uses: fact_deliveries, calendar_days
WITH spans AS (
    SELECT order_id, lead_days, count_if(is_holiday)::INT AS holidays,
           count_if(is_optional_day)::INT AS optional_days
    FROM fact_deliveries JOIN calendar_days ON date_key BETWEEN order_date_key AND ship_date_key
    GROUP BY ALL
)
SELECT holidays, optional_days, count(*) AS orders, avg(lead_days) AS mean_lead_days,
       max(lead_days) AS max_lead_days
FROM spans GROUP BY ALL
