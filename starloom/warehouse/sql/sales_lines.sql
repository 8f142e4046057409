-- The sales of both origins, with their sale date and month.
-- uses: fact_sales_retail, fact_sales_export
SELECT *, strptime(sale_date_key::VARCHAR, '%Y%m%d')::DATE AS sale_date,
       strftime(sale_date, '%Y-%m') AS period
FROM (SELECT * FROM fact_sales_retail UNION ALL BY NAME SELECT * FROM fact_sales_export)
