-- uses: screened_purchase_lines
SELECT id_itemcompra AS line_id, id_compra AS purchase_id,
       strftime(data_pedido, '%Y%m%d')::INT AS order_date_key,
       strftime(data_entrada, '%Y%m%d')::INT AS entry_date_key, id_produto AS product_id,
       id_pessoa AS supplier_id, quantidade AS quantity,
       round(vlr_unitario, 2)::DECIMAL(12, 2) AS unit_cost, gross
FROM screened_purchase_lines WHERE reason IS NULL
