-- uses: calendar_days, fx_daily_rates, sales_lines
SELECT year, count(*) AS days, min(calendar_date) AS first_day, max(calendar_date) AS last_day,
       count(*) FILTER (is_holiday) AS holidays, count(*) FILTER (is_optional_day) AS optional_days,
       count(rate_date) AS days_with_rate,
       count(nullif(rate_date, bulletin_date)) AS days_with_carried_rate,
       (SELECT count(DISTINCT sale_date) FROM sales_lines WHERE year(sale_date) = year)
           AS selling_days,
       (SELECT count(*) FROM sales_lines WHERE year(sale_date) = year) AS sale_lines
FROM calendar_days LEFT JOIN fx_daily_rates ON rate_date = calendar_date
GROUP BY year
