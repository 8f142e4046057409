-- The product dimension after merging the last extracts, without surrogate keys.
-- uses: product_extracts
WITH states AS (
    SELECT origin, product_id, product_name, category, price, discontinued,
           if(bool_or(is_first), 1, 2) AS version
    FROM product_extracts WHERE is_first OR is_last GROUP BY ALL
)
SELECT origin, product_id, version, product_name, category, price, discontinued,
       if(version = 1, DATE '1900-01-01', DATE '2026-09-29') AS valid_from,
       if(version < max(version) OVER product, DATE '2026-09-28', NULL) AS valid_to,
       valid_to IS NULL AS is_current
FROM states
WINDOW product AS (PARTITION BY origin, product_id)
QUALIFY min(version) OVER product = 1
