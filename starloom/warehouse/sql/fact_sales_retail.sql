-- uses: screened_retail_lines, preferred_address
SELECT id_itemvenda AS line_id, 'RETAIL' AS origin, id_venda AS order_id,
       strftime(data_venda, '%Y%m%d')::INT AS sale_date_key,
       strftime(data_faturamento, '%Y%m%d')::INT AS invoice_date_key,
       id_pessoa AS customer_id, id_produto AS product_id, neighbourhood_id,
       quantidade AS quantity, round(vlr_unitario, 2)::DECIMAL(12, 2) AS unit_price, gross,
       0::DECIMAL(14, 2) AS discount, gross AS net
FROM screened_retail_lines LEFT JOIN preferred_address ON person_id = id_pessoa
WHERE reason IS NULL
