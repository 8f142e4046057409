-- Delivery figures per carrier name, and overall in the row where is_overall holds.
-- uses: fact_deliveries, carrier_members
WITH sums AS (
    SELECT grouping(carrier_name) = 1 AS is_overall, carrier_id IS NOT NULL AS has_carrier,
           carrier_name, count(*) AS orders, sum(lead_days) AS days, count(lead_days) AS shipped,
           (sum(freight) * 100)::HUGEINT AS cents, count(freight) AS charged
    FROM fact_deliveries LEFT JOIN carrier_members USING (carrier_id)
    GROUP BY GROUPING SETS ((has_carrier, carrier_name), ())
)
SELECT is_overall, has_carrier, carrier_name, orders,
       (sign(days) * ((20 * abs(days) + shipped) // nullif(2 * shipped, 0)) * 0.1)::DECIMAL(10, 1)
           AS mean_lead_days,
       (sign(cents) * ((2 * abs(cents) + charged) // nullif(2 * charged, 0)) * 0.01)::DECIMAL(14, 2)
           AS mean_freight,
       (cents * 0.01)::DECIMAL(24, 2) AS total_freight
FROM sums
