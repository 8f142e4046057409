-- The first version of the product dimension, without surrogate keys.
-- uses: product_extracts
SELECT * EXCLUDE (extracted_on, is_first, is_last), 1 AS version, DATE '1900-01-01' AS valid_from,
       NULL::DATE AS valid_to, true AS is_current
FROM product_extracts WHERE is_first
