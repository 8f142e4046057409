-- uses: screened_purchase_lines
WITH leads AS (
    SELECT DISTINCT id_compra, id_pessoa, data_pedido, data_entrada - data_pedido AS days
    FROM screened_purchase_lines WHERE reason IS NULL
)
SELECT id_pessoa AS supplier_id, count(*) AS purchases, count(*) - count(days) AS pending,
       avg(days) AS mean_lead_days, median(days::DOUBLE) AS median_lead_days,
       max(days)::INT AS max_lead_days,
       count(*) FILTER (days > (SELECT avg(days) FROM leads)) AS slow_purchases
FROM leads GROUP BY id_pessoa
