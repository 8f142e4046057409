-- Every retail sale line once, with the reason why it is left out, if any.
-- uses: customer_members, product_members
SELECT l.*, id_pessoa, data_venda, data_faturamento, h.loaded_at AS header_loaded_at,
       try_cast(round(quantidade * vlr_unitario::DECIMAL(25, 3), 2) AS DECIMAL(14, 2)) AS gross,
       CASE WHEN h.id_venda IS NULL THEN 'no_header'
            WHEN data_venda IS NULL OR year(data_venda) NOT BETWEEN 1996 AND 2026
                 OR year(data_faturamento) NOT BETWEEN 1996 AND 2026 THEN 'bad_date'
            WHEN customer_id IS NULL THEN 'no_party'
            WHEN product_id IS NULL THEN 'no_product'
            WHEN gross IS NULL THEN 'bad_amount' END AS reason
FROM (SELECT DISTINCT * FROM itens_vendas) l
LEFT JOIN vendas h ON h.id_venda = l.id_venda
LEFT JOIN customer_members c ON c.origin = 'RETAIL' AND customer_id = id_pessoa
LEFT JOIN product_members p ON p.origin = 'RETAIL' AND product_id = id_produto
