-- uses: dim_locality_domestic
WITH keys (rule_name, copies) AS (
    SELECT 'sale_line', count(*) FROM itens_vendas GROUP BY id_itemvenda
    UNION ALL SELECT 'order', count(*) FROM export_orders GROUP BY order_id
    UNION ALL SELECT 'product_extract', count(*) FROM produtos
              GROUP BY origem, id_produto, extracted_on
    UNION ALL SELECT 'person_extract', count(*) FROM pessoas GROUP BY id_pessoa, extracted_on
    UNION ALL SELECT 'preferred_address', count(*) FROM enderecos
              WHERE preferencial GROUP BY id_pessoa
    UNION ALL SELECT 'locality', count(*) FROM dim_locality_domestic
              GROUP BY nullif(state_code, ''), nullif(city, ''), nullif(neighbourhood, '')
    UNION ALL SELECT unnest(['sale_line', 'order', 'product_extract', 'person_extract',
                             'preferred_address', 'locality']), 0
)
SELECT rule_name, sum(copies)::BIGINT AS checked, count(*) FILTER (copies > 1) AS duplicated_keys,
       (sum(copies) - count(*) FILTER (copies > 0))::BIGINT AS excess_rows,
       max(copies) AS max_copies
FROM keys GROUP BY rule_name
