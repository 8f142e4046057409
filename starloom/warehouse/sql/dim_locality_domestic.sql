-- uses: municipality_file_read
WITH first_streets AS (
    SELECT *, min(cep) OVER (PARTITION BY id_bairro) AS postcode
    FROM logradouros
    QUALIFY id_logradouro = min(id_logradouro) OVER (PARTITION BY id_bairro)
)
SELECT id_bairro AS neighbourhood_id, nome_bairro AS neighbourhood, regiao_cidade AS city_zone,
       nome_cidade AS city, sigla AS state_code, nome_estado AS state_name, postcode,
       'Brasil' AS country, municipality_code, population, population_year
FROM first_streets
LEFT JOIN municipality_file_read m ON m.city = nome_cidade AND m.state_code = sigla
QUALIFY row_number() OVER (PARTITION BY id_bairro ORDER BY municipality_code) = 1
