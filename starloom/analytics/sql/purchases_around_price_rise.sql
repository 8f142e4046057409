-- uses: screened_purchase_lines, scd2_product_history
WITH versions AS (
    SELECT *, price > lag(price) OVER (PARTITION BY product_id ORDER BY version) AS is_rise
    FROM scd2_product_history WHERE origin = 'RETAIL'
)
SELECT id_itemcompra AS line_id, id_produto AS product_id, version AS product_version,
       price AS list_price,
       (data_pedido - (SELECT max(r.valid_from) FROM versions r
                       WHERE r.product_id = id_produto AND r.is_rise
                         AND r.valid_from <= data_pedido))::INT AS days_since_rise,
       ((SELECT min(r.valid_from) FROM versions r
         WHERE r.product_id = id_produto AND r.is_rise AND r.valid_from > data_pedido)
        - data_pedido)::INT AS days_to_rise
FROM screened_purchase_lines
JOIN versions v ON v.product_id = id_produto
               AND data_pedido BETWEEN v.valid_from AND coalesce(v.valid_to, 'infinity')
WHERE reason IS NULL
