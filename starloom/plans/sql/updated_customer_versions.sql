-- The customer dimension after merging the last extracts, without surrogate keys.
-- uses: customer_extracts
WITH states AS (
    SELECT origin, customer_id, customer_name, income_band, if(bool_or(is_first), 1, 2) AS version
    FROM customer_extracts WHERE is_first OR is_last GROUP BY ALL
)
SELECT origin, customer_id, version, customer_name, income_band,
       if(version = 1, DATE '1900-01-01', DATE '2026-09-29') AS valid_from,
       if(version < max(version) OVER customer, DATE '2026-09-28', NULL) AS valid_to,
       valid_to IS NULL AS is_current
FROM states
WINDOW customer AS (PARTITION BY origin, customer_id)
QUALIFY min(version) OVER customer = 1
