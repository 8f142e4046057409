WITH newest AS (
    SELECT kind, subject, if(json_valid(body), body, NULL) AS document
    FROM external_files WHERE json_type(document) = 'ARRAY'
    QUALIFY file_id = max(file_id) OVER (PARTITION BY kind, subject)
), places AS (
    SELECT subject, json_extract_string(place, '$.nome') AS name,
           try_cast(json_extract_string(place, '$.id') AS BIGINT) AS id,
           json_extract_string(place, '$.microrregiao.mesorregiao.UF.sigla') AS listed_state
    FROM (SELECT *, unnest(json_extract(document, '$[*]')) AS place FROM newest)
    WHERE kind = 'places_json' AND json_type(place, '$.id') IN ('BIGINT', 'UBIGINT')
), populations AS (
    SELECT subject, json_keys(series)[1] AS year, json_extract_string(series, '$.*')[1] AS people
    FROM (SELECT *, json_extract(document, '$[0].resultados[0].series[0].serie') AS series
          FROM newest)
    WHERE kind = 'population_json'
)
SELECT sigla AS state_code, nome_cidade AS city, id::VARCHAR AS municipality_code, listed_state,
       try_cast(regexp_extract(people, '^\d{1,9}$') AS INT) AS population,
       try_cast(regexp_extract(year, '^\d{1,9}$') AS INT) AS population_year
FROM (SELECT DISTINCT sigla, nome_cidade FROM logradouros)
LEFT JOIN places ON places.subject = sigla AND lower(name) = lower(nome_cidade)
LEFT JOIN populations ON populations.subject = id::VARCHAR
WHERE sigla IS NOT NULL AND nome_cidade IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sigla, nome_cidade ORDER BY id) = 1
