-- uses: latest_orders, folded_cities, municipality_file_read
WITH members AS (
    SELECT country, region, city_key, min(ship_city) AS spelling
    FROM latest_orders WHERE city_key IS NOT NULL GROUP BY ALL
), official AS (
    SELECT 'Brasil' AS country, state_code AS region, city_key, municipality_code, population,
           population_year
    FROM municipality_file_read JOIN folded_cities ON written = city
    QUALIFY row_number() OVER (PARTITION BY state_code, city_key ORDER BY municipality_code) = 1
)
SELECT country, region, city_key,
       coalesce((SELECT min(nome_cidade)
                 FROM logradouros JOIN folded_cities f ON written = nome_cidade
                 WHERE m.country = 'Brasil' AND sigla = m.region AND f.city_key = m.city_key),
                spelling) AS city,
       coalesce((SELECT min(nome_estado) FROM logradouros
                 WHERE m.country = 'Brasil' AND sigla = m.region),
                (SELECT min(master_name) FROM export_masters
                 WHERE entity = 'state' AND region_code = m.region)) AS state_name,
       municipality_code, population, population_year
FROM members m LEFT JOIN official USING (country, region, city_key)
