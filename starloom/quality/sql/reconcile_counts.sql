-- uses: facts_load, dimensions_load, dim_locality_domestic
WITH expected (table_name, origin, source_rows) AS (
    VALUES
    ('fato_vendas', 'RETAIL', (SELECT count(DISTINCT id_itemvenda) FROM itens_vendas)),
    ('fato_vendas', 'EXPORT', (SELECT count(*) FROM order_details)),
    ('fato_compras', 'RETAIL', (SELECT count(DISTINCT id_itemcompra) FROM itens_compras)),
    ('fato_entregas', 'EXPORT', (SELECT count(DISTINCT order_id) FROM export_orders)),
    ('dim_localidade', 'RETAIL', (SELECT count(DISTINCT id_bairro) FROM logradouros)),
    ('dim_produto', 'RETAIL',
     (SELECT count(DISTINCT id_produto) FROM produtos WHERE origem = 'RETAIL')),
    ('dim_produto', 'EXPORT',
     (SELECT count(DISTINCT id_produto) FROM produtos WHERE origem = 'EXPORT')),
    ('dim_cliente', 'RETAIL',
     (SELECT count(DISTINCT id_pessoa) FROM pessoas WHERE tipo_pessoa IN (1, 2))),
    ('dim_cliente', 'EXPORT',
     (SELECT count(DISTINCT master_id) FROM export_masters WHERE entity = 'customer')),
    ('dim_fornecedor', 'RETAIL',
     (SELECT count(DISTINCT id_pessoa) FROM pessoas WHERE tipo_pessoa = 3)),
    ('dim_fornecedor', 'EXPORT',
     (SELECT count(DISTINCT master_id) FROM export_masters WHERE entity = 'supplier')),
    ('dim_vendedor', 'EXPORT',
     (SELECT count(DISTINCT master_id) FROM export_masters WHERE entity = 'employee')),
    ('dim_transportadora', 'EXPORT',
     (SELECT count(DISTINCT master_id) FROM export_masters WHERE entity = 'shipper'))
), loaded (table_name, origin, warehouse_rows) AS (
    SELECT table_name, origin, row_count FROM facts_load
    UNION ALL SELECT 'dim_localidade', 'RETAIL', count(*) FROM dim_locality_domestic
    UNION ALL SELECT table_name, 'RETAIL', home_rows FROM dimensions_load
              WHERE table_name <> 'dim_localidade'
    UNION ALL SELECT table_name, 'EXPORT',
                     if(table_name IN ('dim_vendedor', 'dim_transportadora'), row_count, other_rows)
              FROM dimensions_load
)
SELECT *, source_rows - warehouse_rows AS difference
FROM expected JOIN loaded USING (table_name, origin)
