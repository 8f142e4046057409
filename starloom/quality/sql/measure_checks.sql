-- uses: sales_lines
SELECT origin, count(*) AS sale_lines,
       count(*) FILTER (gross <> quantity * unit_price::DECIMAL(24, 2)) AS gross_errors,
       count(*) FILTER (gross <> net + discount) AS net_errors,
       count(*) FILTER (least(net, gross) < 0) AS negative_amounts,
       count(*) - count(neighbourhood_id) - count(city_key) AS without_locality,
       count(*) - count(invoice_date_key) AS without_invoice
FROM sales_lines GROUP BY origin
