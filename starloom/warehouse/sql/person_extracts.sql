SELECT *, extracted_on = min(extracted_on) OVER person AS is_first,
       extracted_on = max(extracted_on) OVER person AS is_last
FROM (SELECT DISTINCT * FROM pessoas)
WINDOW person AS (PARTITION BY id_pessoa)
