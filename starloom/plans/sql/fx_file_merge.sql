-- uses: delimited_lines
WITH delivered AS (
    SELECT try_cast(split_part(line, ';', 1) AS DATE) AS data_cotacao,
           try_cast(split_part(line, ';', 2) AS DECIMAL(12, 6)) AS buy,
           try_cast(split_part(line, ';', 3) AS DECIMAL(12, 6)) AS sell
    FROM delimited_lines
    WHERE kind = 'fx_csv' AND data_cotacao >= DATE '0001-01-01'
      AND regexp_full_match(line, '\d{4}-\d\d-\d\d(;\d{1,6}(\.\d{1,6})?){2}')
    QUALIFY rank() OVER (PARTITION BY data_cotacao ORDER BY file_id DESC, line_number DESC) = 1
)
SELECT data_cotacao AS rate_date, coalesce(buy, cotacao_compra) AS buy_rate,
       coalesce(sell, cotacao_venda) AS sell_rate,
       CASE WHEN cotacao_compra IS NULL THEN 'inserted'
            WHEN buy <> cotacao_compra OR sell <> cotacao_venda THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM cotacao_dolar FULL JOIN delivered USING (data_cotacao)
