-- uses: person_extracts, master_extracts
SELECT 'RETAIL' AS origin, id_pessoa AS customer_id, nome AS customer_name,
       '***.***.***-' || cpf_cnpj[-2:] AS masked_tax_id, tipo_pessoa AS person_type, sexo AS sex,
       estado_civil AS marital_status,
       if(tipo_pessoa = 1,
          ['Não informado', 'Até R$ 3 mil', 'R$ 3 a 7,5 mil', 'R$ 7,5 a 15 mil',
           'Acima de R$ 15 mil'][1 + len([b FOR b IN [0, 3000, 7500, 15000] IF renda > b])],
          NULL) AS income_band,
       data_nascimento AS birth_date, 'Brasil' AS country, extracted_on, is_first, is_last
FROM person_extracts WHERE tipo_pessoa IN (1, 2)
UNION ALL BY NAME
SELECT 'EXPORT' AS origin, master_id AS customer_id, master_name AS customer_name, country,
       extracted_on, is_first, is_last
FROM master_extracts WHERE entity = 'customer'
