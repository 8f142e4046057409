-- uses: calendar_days, mart_references
SELECT date_key, calendar_date, is_weekend, is_holiday, holiday_name,
       count(*) FILTER (column_name = 'sale_date_key') AS lines_sold,
       count(*) FILTER (column_name = 'invoice_date_key') AS lines_invoiced
FROM calendar_days JOIN mart_references ON member = date_key::VARCHAR
WHERE mart = 'dm_vendas' AND dimension = 'dim_tempo'
GROUP BY ALL
