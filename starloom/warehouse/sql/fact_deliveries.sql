-- uses: latest_orders, float_decimals, customer_members, carrier_members
SELECT order_id, strftime(order_date, '%Y%m%d')::INT AS order_date_key,
       strftime(shipped_date, '%Y%m%d')::INT AS ship_date_key, c.customer_id, carrier_id,
       o.country, region, city_key, try(round(exact * rate, 2)::DECIMAL(14, 2)) AS freight,
       (SELECT nullif(count(*), 0)::INT FROM order_details d WHERE d.order_id = o.order_id)
           AS item_count,
       (shipped_date - order_date)::INT AS lead_days
FROM latest_orders o
LEFT JOIN float_decimals ON stored = o.freight
LEFT JOIN customer_members c ON c.origin = 'EXPORT' AND c.customer_id = o.customer_id
LEFT JOIN carrier_members ON carrier_id = ship_via
WHERE well_dated AND rate IS NOT NULL
