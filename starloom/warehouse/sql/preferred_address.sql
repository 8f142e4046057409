SELECT id_pessoa AS person_id, id_endereco AS address_id, id_bairro AS neighbourhood_id,
       nome_cidade AS city, sigla AS state_code,
       count(*) OVER (PARTITION BY id_pessoa) AS candidates
FROM enderecos JOIN logradouros USING (id_logradouro)
WHERE preferencial AND id_pessoa IS NOT NULL
QUALIFY id_endereco = min(id_endereco) OVER (PARTITION BY id_pessoa)
