-- uses: calendar_days, dimensions_load, facts_load, marts_load
SELECT 'dw' AS layer, 'dim_tempo' AS table_name, count(*) AS row_count FROM calendar_days
UNION ALL SELECT 'dw', table_name, row_count FROM dimensions_load
UNION ALL SELECT 'dw', table_name, sum(row_count)::BIGINT FROM facts_load GROUP BY table_name
UNION ALL SELECT * FROM marts_load
