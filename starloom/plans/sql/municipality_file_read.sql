-- uses: delimited_lines
WITH cut AS (
    SELECT *, regexp_extract_all(line || ';', '("(?:[^"]|"")*"|[^";][^;]*|);', 1) AS pieces,
           [nullif(if(p LIKE '"%', replace(p[2:-2], '""', '"'), p), '') FOR p IN pieces] AS f
    FROM delimited_lines WHERE kind = 'municipality_csv'
)
SELECT f[1] AS municipality_code, f[2] AS city, f[3] AS state_code,
       try_cast(f[4] AS INT) AS population, try_cast(f[5] AS INT) AS population_year
FROM cut
WHERE array_to_string(pieces, ';') = line AND len(f) = 5 AND list_count(f[1:3]) = 3
  AND regexp_full_match(coalesce(f[4], '0'), '\d{1,9}')
  AND regexp_full_match(coalesce(f[5], '0'), '\d{1,9}')
QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY file_id DESC, line_number DESC) = 1
