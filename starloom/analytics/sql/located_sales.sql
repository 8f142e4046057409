-- The sales lines that have a locality, with its state and municipality.
-- uses: sales_lines, dim_locality_domestic, dim_locality_destination
SELECT origin, order_id, net, l.country, state_code, state_name, municipality_code
FROM sales_lines JOIN dim_locality_domestic l USING (neighbourhood_id)
UNION ALL
SELECT origin, order_id, net, country, nullif(region, ''), state_name, municipality_code
FROM sales_lines JOIN dim_locality_destination USING (country, region, city_key)
