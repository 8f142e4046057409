-- uses: dim_locality_domestic, dim_locality_destination
SELECT 'neighbourhood' AS grain, count(*) AS localities, count(municipality_code) AS with_code,
       count(population) AS with_population
FROM dim_locality_domestic
UNION ALL
SELECT 'city', count(*), count(municipality_code), count(population)
FROM dim_locality_destination WHERE country = 'Brasil'
