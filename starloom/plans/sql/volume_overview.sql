-- uses: full_load
SELECT layer || '.' || table_name AS name, row_count
FROM full_load WHERE table_name LIKE 'fato%' OR name = 'dw.dim_tempo'
