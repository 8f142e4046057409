-- Amounts are whole cents; (2n + d) // 2d rounds the positive fraction n / d half up.
-- uses: fact_purchases, fact_sales_retail, product_members
WITH bought AS (
    SELECT product_id, sum(quantity) AS b, (sum(gross) * 100)::HUGEINT AS cost
    FROM fact_purchases GROUP BY ALL
), sold AS (
    SELECT product_id, sum(quantity) AS s, (sum(net) * 100)::HUGEINT AS revenue
    FROM fact_sales_retail GROUP BY ALL
), cents AS (
    SELECT *, revenue * b - cost * s AS gap,
           sign(cost * b) * ((2 * abs(cost) + abs(b)) // nullif(2 * abs(b), 0)) AS unit_cost,
           sign(revenue * s) * ((2 * abs(revenue) + abs(s)) // nullif(2 * abs(s), 0)) AS unit_price,
           sign(gap) * sign(b * s) * ((2 * abs(gap) + abs(b * s)) // nullif(2 * abs(b * s), 0))
               AS margin
    FROM bought JOIN sold USING (product_id)
)
SELECT product_id, product_name, b::BIGINT AS units_bought, s::BIGINT AS units_sold,
       (unit_cost * 0.01)::DECIMAL(24, 2) AS mean_cost,
       (unit_price * 0.01)::DECIMAL(24, 2) AS mean_price,
       (margin * 0.01)::DECIMAL(24, 2) AS unit_margin,
       (sign(margin) * sign(unit_price)
        * ((2000 * abs(margin) + abs(unit_price)) // nullif(2 * abs(unit_price), 0))
        * 0.1)::DECIMAL(28, 1) AS margin_pct
FROM cents JOIN product_members USING (product_id)
WHERE origin = 'RETAIL'
