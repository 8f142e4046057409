-- uses: fact_sales_retail
SELECT * EXCLUDE (origin, unit_price, gross, discount) FROM fact_sales_retail
