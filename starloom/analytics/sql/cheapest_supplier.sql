-- uses: fact_purchases
WITH offers AS (
    SELECT product_id, supplier_id, sum(quantity)::BIGINT AS units,
           (sum(gross) * 100)::HUGEINT AS cents,
           (sign(cents) * ((2 * abs(cents) + units) // (2 * units)) * 0.01)::DECIMAL(24, 2) AS cost
    FROM fact_purchases GROUP BY product_id, supplier_id HAVING units > 0
)
SELECT product_id, supplier_id, cost AS mean_cost, units,
       count(*) OVER (PARTITION BY product_id) AS offers, lead(cost) OVER cheapest AS next_cost
FROM offers
WINDOW cheapest AS (PARTITION BY product_id ORDER BY cost, supplier_id)
QUALIFY row_number() OVER cheapest = 1
