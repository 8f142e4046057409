SELECT rate_date, data_cotacao AS bulletin_date, cotacao_compra AS buy_rate,
       cotacao_venda AS sell_rate
FROM (
    SELECT unnest(generate_series(min(data_cotacao), max(data_cotacao), INTERVAL 1 DAY))::DATE
    FROM cotacao_dolar
) days (rate_date)
ASOF JOIN cotacao_dolar ON rate_date >= data_cotacao
