-- uses: sales_lines, customer_members
SELECT origin, if(person_type = 1, 'PF', 'PJ') AS customer_type,
       count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
       sum(net)::DECIMAL(24, 2) AS revenue, revenue::DOUBLE / orders AS revenue_per_order,
       revenue::DOUBLE / nullif(sum(revenue) OVER (), 0)::DOUBLE AS revenue_share
FROM sales_lines JOIN customer_members USING (origin, customer_id)
GROUP BY origin, customer_type
