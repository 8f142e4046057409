-- uses: located_sales, municipality_file_read
SELECT municipality_code, city, m.state_code, population, sum(net)::DECIMAL(24, 2) AS revenue,
       revenue::DOUBLE / nullif(population, 0) AS revenue_per_inhabitant
FROM located_sales JOIN municipality_file_read m USING (municipality_code)
GROUP BY municipality_code, city, m.state_code, population
