-- Every usable product extract, and whether it is the first or last of all the product's extracts.
SELECT origem AS origin, id_produto AS product_id, nome AS product_name, categoria AS category,
       round(preco, 2)::DECIMAL(12, 2) AS price,
       origem <> 'RETAIL' AND coalesce(descontinuado <> 0, false) AS discontinued, extracted_on,
       extracted_on = min(extracted_on) OVER product AS is_first,
       extracted_on = max(extracted_on) OVER product AS is_last
FROM (SELECT DISTINCT * FROM produtos)
WINDOW product AS (PARTITION BY origem, id_produto)
QUALIFY NOT (origem = 'RETAIL' AND categoria IS NULL)
