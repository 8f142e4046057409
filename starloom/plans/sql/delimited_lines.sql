-- The data lines of all downloaded delimited files.
SELECT * FROM (
    SELECT file_id, kind, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
    FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM external_files)
    WHERE kind IN ('fx_csv', 'municipality_csv')
)
WHERE line_number > 1 AND line <> ''
