-- uses: fact_deliveries, customer_members
SELECT origin, customer_id, customer_name, c.country, 1 AS version, true AS is_current,
       count(*) AS deliveries, sum(freight)::DECIMAL(24, 2) AS freight
FROM fact_deliveries JOIN customer_members c USING (customer_id)
WHERE origin = 'EXPORT'
GROUP BY ALL
