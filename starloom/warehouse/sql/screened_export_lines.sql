-- Every export order line, with the reason why it is left out, if any.
-- uses: latest_orders, float_decimals, customer_members, product_members
WITH valued AS (
    SELECT d.order_id, d.product_id, d.quantity::INT AS quantity, o.* EXCLUDE (order_id),
           try(round(price.exact * rate, 2)::DECIMAL(12, 2)) AS price_in_brl,
           try(round(share.exact, 4)::DECIMAL(5, 4)) AS discount_pct,
           try((d.quantity * price_in_brl)::DECIMAL(14, 2)) AS gross,
           try(round(gross * share.exact, 2)::DECIMAL(14, 2)) AS discount_in_brl,
           try((gross - discount_in_brl)::DECIMAL(14, 2)) AS net
    FROM order_details d
    LEFT JOIN latest_orders o USING (order_id)
    JOIN float_decimals price ON price.stored = d.unit_price
    JOIN float_decimals share ON share.stored = d.discount
)
SELECT v.*,
       CASE WHEN loaded_at IS NULL THEN 'no_header'
            WHEN NOT well_dated THEN 'bad_date'
            WHEN rate IS NULL THEN 'no_rate'
            WHEN c.customer_id IS NULL THEN 'no_party'
            WHEN p.product_id IS NULL THEN 'no_product'
            WHEN net IS NULL OR discount_pct IS NULL THEN 'bad_amount' END AS reason
FROM valued v
LEFT JOIN customer_members c ON c.origin = 'EXPORT' AND c.customer_id = v.customer_id
LEFT JOIN product_members p ON p.origin = 'EXPORT' AND p.product_id = v.product_id
