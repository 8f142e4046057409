-- uses: screened_export_lines, seller_members
SELECT order_id, product_id, 'EXPORT' AS origin,
       strftime(order_date, '%Y%m%d')::INT AS sale_date_key,
       strftime(shipped_date, '%Y%m%d')::INT AS invoice_date_key, customer_id, seller_id,
       l.country, region, city_key, rate, quantity, price_in_brl AS unit_price, discount_pct,
       gross, discount_in_brl AS discount, net
FROM screened_export_lines l LEFT JOIN seller_members ON seller_id = employee_id
WHERE reason IS NULL
