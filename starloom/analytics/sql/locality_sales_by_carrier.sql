-- uses: fact_deliveries, fact_sales_export
WITH served AS (
    SELECT country, region, city_key, carrier_id, count(*) AS deliveries,
           sum(freight)::DECIMAL(24, 2) AS freight
    FROM fact_deliveries WHERE city_key IS NOT NULL AND carrier_id IS NOT NULL GROUP BY ALL
), sold AS (
    SELECT country, region, city_key, count(*) AS lines, sum(net) AS revenue
    FROM fact_sales_export GROUP BY ALL
)
SELECT served.*,
       deliveries / sum(deliveries) OVER (PARTITION BY country, region, city_key) AS delivery_share,
       coalesce(lines, 0) AS locality_lines,
       coalesce(revenue, 0)::DECIMAL(24, 2) AS locality_revenue
FROM served LEFT JOIN sold USING (country, region, city_key)
