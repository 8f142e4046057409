-- uses: fact_sales_export, seller_members
SELECT seller_id, f.country, region, seller_name, count(DISTINCT order_id) AS orders,
       sum(net)::DECIMAL(24, 2) AS revenue,
       rank() OVER (PARTITION BY f.country, region ORDER BY revenue DESC) AS region_rank
FROM fact_sales_export f JOIN seller_members USING (seller_id)
WHERE city_key IS NOT NULL
GROUP BY seller_id, f.country, region, seller_name
