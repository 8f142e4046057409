-- uses: screened_retail_lines, scd2_product_history
WITH lines AS (
    SELECT *, last_day(greatest(loaded_at, header_loaded_at)) AS batch_end
    FROM screened_retail_lines WHERE reason IS NULL
)
SELECT id_itemvenda AS line_id, id_produto AS product_id,
       strftime(data_venda, '%Y%m%d')::INT AS sale_date_key, gross AS net,
       strftime(batch_end, '%Y-%m') AS batch, version AS product_version,
       batch > strftime(data_venda, '%Y-%m') AS is_late
FROM lines
LEFT JOIN scd2_product_history
       ON origin = 'RETAIL' AND product_id = id_produto
      AND batch_end BETWEEN valid_from AND coalesce(valid_to, 'infinity')
