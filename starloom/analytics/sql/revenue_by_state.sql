-- uses: located_sales
SELECT (row_number() OVER (ORDER BY sum(net) DESC, state_code, state_name))::INT AS place,
       state_code, state_name, sum(net)::DECIMAL(24, 2) AS revenue,
       count(DISTINCT (origin, order_id)) AS orders
FROM located_sales WHERE country = 'Brasil'
GROUP BY state_code, state_name
QUALIFY place <= 15
