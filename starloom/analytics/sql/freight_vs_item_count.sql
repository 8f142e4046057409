-- uses: fact_deliveries
WITH taken AS (FROM fact_deliveries WHERE item_count IS NOT NULL AND freight IS NOT NULL)
SELECT item_count, count(*) AS orders, sum(freight)::DECIMAL(24, 2) AS total_freight,
       total_freight::DOUBLE / orders AS mean_freight,
       (SELECT corr(freight, item_count) FROM taken
        HAVING count(DISTINCT item_count) > 1 AND count(DISTINCT freight) > 1) AS correlation,
       (SELECT regr_slope(freight, item_count) FROM taken
        HAVING count(DISTINCT item_count) > 1) AS slope
FROM taken GROUP BY item_count
