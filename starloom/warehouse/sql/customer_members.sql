-- uses: customer_extracts
SELECT * EXCLUDE (extracted_on, is_first, is_last) FROM customer_extracts WHERE is_first
