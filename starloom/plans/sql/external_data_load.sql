-- uses: municipality_file_read, fx_daily_rates
SELECT dataset, row_count, format('{} a {}', lowest, highest) AS detail
FROM (
    SELECT 'municipalities', count(*), min(population)::VARCHAR, max(population)::VARCHAR
    FROM municipality_file_read
    UNION ALL
    SELECT 'fx_bulletins', count(*), min(data_cotacao)::VARCHAR, max(data_cotacao)::VARCHAR
    FROM cotacao_dolar
    UNION ALL
    SELECT 'fx_daily', count(*), min(rate_date)::VARCHAR, max(rate_date)::VARCHAR
    FROM fx_daily_rates
) census (dataset, row_count, lowest, highest)
