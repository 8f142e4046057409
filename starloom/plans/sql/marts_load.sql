-- uses: mart_references, facts_load
WITH tables (mart, table_name) AS (
    SELECT 'dm_vendas', unnest(['fato_vendas', 'dim_tempo', 'dim_produto', 'dim_cliente',
                                'dim_localidade', 'dim_vendedor'])
    UNION ALL
    SELECT 'dm_suprimentos', unnest(['fato_compras', 'dim_tempo', 'dim_produto', 'dim_fornecedor'])
    UNION ALL
    SELECT 'dm_logistica', unnest(['fato_entregas', 'dim_tempo', 'dim_cliente', 'dim_localidade',
                                   'dim_transportadora'])
)
SELECT *, coalesce(
    (SELECT sum(row_count) FROM facts_load f WHERE f.table_name = t.table_name),
    (SELECT count(DISTINCT member) FROM mart_references r
     WHERE r.mart = t.mart AND dimension = t.table_name))::BIGINT AS row_count
FROM tables t
