-- uses: sales_lines
WITH sales AS (
    SELECT origin, order_id, period, sale_date,
           strptime(invoice_date_key::VARCHAR, '%Y%m%d')::DATE AS invoice_date, sum(net) AS net
    FROM sales_lines GROUP BY ALL
)
SELECT origin, period AS sale_period, strftime(invoice_date, '%Y-%m') AS invoice_period,
       count(*) AS orders, sum(net)::DECIMAL(24, 2) AS revenue,
       avg(invoice_date - sale_date) AS mean_days, max(invoice_date - sale_date)::INT AS max_days
FROM sales GROUP BY ALL
