-- uses: product_extracts
WITH openings AS (
    SELECT *, [product_name, category, price::VARCHAR, discontinued::VARCHAR] AS state
    FROM product_extracts
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY origin, product_id ORDER BY extracted_on)
)
SELECT origin, product_id, (row_number() OVER product)::INT AS version, product_name, category,
       price, discontinued, if(version = 1, DATE '1900-01-01', extracted_on) AS valid_from,
       lead(extracted_on) OVER product - 1 AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW product AS (PARTITION BY origin, product_id ORDER BY extracted_on)
