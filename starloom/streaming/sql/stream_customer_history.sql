-- uses: scd2_customer_history
SELECT * EXCLUDE (origin) FROM scd2_customer_history WHERE origin = 'RETAIL'
