-- uses: monthly_models
SELECT * EXCLUDE (product_id) REPLACE (round(forecast, 2) AS forecast)
FROM monthly_models WHERE product_id IS NULL
