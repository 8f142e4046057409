-- uses: fact_deliveries
WITH sums AS (
    SELECT country, region, city_key, count(*) AS orders, sum(lead_days) AS days,
           nullif(count(lead_days), 0) AS shipped
    FROM fact_deliveries WHERE city_key IS NOT NULL GROUP BY ALL
)
SELECT country, region, city_key, orders, orders / sum(orders) OVER () AS order_share,
       rank() OVER (ORDER BY orders DESC) AS volume_rank,
       (sign(days) * ((20 * abs(days) + shipped) // (2 * shipped)) * 0.1)::DECIMAL(10, 1)
           AS mean_lead_days,
       if(shipped IS NULL, NULL, rank() OVER (ORDER BY mean_lead_days DESC)) AS lead_rank
FROM sums
