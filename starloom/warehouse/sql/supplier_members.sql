-- uses: person_extracts, master_extracts, preferred_address
SELECT 'RETAIL' AS origin, id_pessoa AS supplier_id, nome AS supplier_name, city,
       'Brasil' AS country
FROM person_extracts LEFT JOIN preferred_address ON person_id = id_pessoa
WHERE is_first AND tipo_pessoa = 3
UNION ALL
SELECT 'EXPORT', master_id, master_name, city, country
FROM master_extracts WHERE is_first AND entity = 'supplier'
