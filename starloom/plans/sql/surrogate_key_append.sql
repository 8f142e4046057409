-- uses: customer_extracts
SELECT origin, customer_id, extracted_on AS batch_date,
       row_number() OVER (ORDER BY extracted_on, origin DESC, customer_id) AS customer_sk
FROM customer_extracts WHERE is_first
