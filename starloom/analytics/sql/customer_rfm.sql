-- uses: sales_lines, customer_members
SELECT customer_id, customer_name, if(person_type = 2, 'PJ', 'PF') AS customer_type,
       max(sale_date) AS last_purchase,
       (max(last_purchase) OVER () - last_purchase)::INT AS recency_days,
       count(DISTINCT order_id) AS orders, sum(net)::DECIMAL(24, 2) AS total_value
FROM sales_lines JOIN customer_members USING (origin, customer_id)
WHERE origin = 'RETAIL'
GROUP BY customer_id, customer_name, customer_type
