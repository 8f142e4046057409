-- uses: monthly_models
SELECT * EXCLUDE (r2) FROM monthly_models WHERE product_id IS NOT NULL
