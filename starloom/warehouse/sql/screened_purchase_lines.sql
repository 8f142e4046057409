-- uses: supplier_members, product_members
SELECT l.*,
       try_cast(round(quantidade * vlr_unitario::DECIMAL(25, 3), 2) AS DECIMAL(14, 2)) AS gross,
       CASE WHEN id_compra IS NULL THEN 'no_header'
            WHEN data_pedido IS NULL OR year(data_pedido) NOT BETWEEN 1996 AND 2026
                 OR year(data_entrada) NOT BETWEEN 1996 AND 2026 THEN 'bad_date'
            WHEN supplier_id IS NULL THEN 'no_party'
            WHEN product_id IS NULL THEN 'no_product'
            WHEN gross IS NULL THEN 'bad_amount' END AS reason
FROM itens_compras l
LEFT JOIN supplier_members s ON s.origin = 'RETAIL' AND supplier_id = id_pessoa
LEFT JOIN product_members p ON p.origin = 'RETAIL' AND product_id = id_produto
