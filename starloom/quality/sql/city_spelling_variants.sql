-- uses: latest_orders, dim_locality_destination
SELECT country, region, city_key, ship_city AS spelling, city, ship_city = city AS is_canonical,
       count(*) AS orders
FROM latest_orders JOIN dim_locality_destination USING (country, region, city_key)
GROUP BY country, region, city_key, ship_city, city
QUALIFY count(*) OVER (PARTITION BY country, region, city_key) > 1
