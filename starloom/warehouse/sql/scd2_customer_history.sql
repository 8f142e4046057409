-- uses: customer_extracts
WITH openings AS (
    SELECT *, [customer_name, income_band] AS state
    FROM customer_extracts
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY origin, customer_id ORDER BY extracted_on)
)
SELECT origin, customer_id, (row_number() OVER customer)::INT AS version, customer_name,
       income_band, if(version = 1, DATE '1900-01-01', extracted_on) AS valid_from,
       lead(extracted_on) OVER customer - 1 AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW customer AS (PARTITION BY origin, customer_id ORDER BY extracted_on)
