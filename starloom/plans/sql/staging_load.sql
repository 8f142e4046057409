SELECT 'vendas' AS table_name, count(*) AS rows_read, count(DISTINCT t) AS rows_staged,
       count(DISTINCT id_venda) AS distinct_keys
FROM vendas t
UNION ALL
SELECT 'itens_vendas', count(*), count(DISTINCT t), count(DISTINCT id_itemvenda) FROM itens_vendas t
UNION ALL
SELECT 'itens_compras', count(*), count(DISTINCT t), count(DISTINCT id_itemcompra)
FROM itens_compras t
UNION ALL
SELECT 'pessoas', count(*), count(DISTINCT t), count(DISTINCT id_pessoa) FROM pessoas t
UNION ALL
SELECT 'enderecos', count(*), count(DISTINCT t), count(DISTINCT id_endereco) FROM enderecos t
UNION ALL
SELECT 'logradouros', count(*), count(DISTINCT t), count(DISTINCT id_logradouro) FROM logradouros t
UNION ALL
SELECT 'produtos', count(*), count(DISTINCT t), count(DISTINCT (origem, id_produto)) FROM produtos t
UNION ALL
SELECT 'export_orders', count(*), count(DISTINCT t), count(DISTINCT order_id) FROM export_orders t
UNION ALL
SELECT 'order_details', count(*), count(DISTINCT t), count(DISTINCT (order_id, product_id))
FROM order_details t
UNION ALL
SELECT 'export_masters', count(*), count(DISTINCT t), count(DISTINCT (entity, master_id))
FROM export_masters t
