WITH bulletins AS (
    SELECT file_id, unnest(elements) AS bulletin, generate_subscripts(elements, 1) AS position
    FROM (
        SELECT file_id, json_extract(if(json_valid(body), body, NULL), '$.value[*]') AS elements
        FROM external_files WHERE kind = 'fx_json'
    )
), typed AS (
    -- A JSON string keeps its quotes here, so only numbers can be cast.
    SELECT *, split_part(json_extract_string(bulletin, '$.dataHoraCotacao'), ' ', 1) AS written,
           try_cast(written AS DATE) AS rate_date,
           try_cast((bulletin -> '$.cotacaoCompra')::VARCHAR AS DECIMAL(12, 6)) AS buy_rate,
           try_cast((bulletin -> '$.cotacaoVenda')::VARCHAR AS DECIMAL(12, 6)) AS sell_rate
    FROM bulletins
)
SELECT rate_date, buy_rate, sell_rate
FROM typed
WHERE regexp_full_match(written, '\d{4}-\d\d-\d\d') AND rate_date >= DATE '0001-01-01'
  AND buy_rate IS NOT NULL AND sell_rate IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY rate_date ORDER BY file_id DESC, position DESC) = 1
