-- uses: fact_deliveries
SELECT * EXCLUDE (country, region, city_key) FROM fact_deliveries
