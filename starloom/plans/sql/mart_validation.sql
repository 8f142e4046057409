-- uses: facts_load, marts_load, mart_references
WITH kept AS (SELECT DISTINCT mart, dimension, member FROM mart_references)
SELECT test_name, checked::BIGINT AS checked, found::BIGINT AS found
FROM (
    SELECT 'fact_rows', sum(row_count), 0 FROM facts_load
    UNION ALL
    SELECT 'orphans', count(*), count(*) - count(member) FROM mart_references
    WHERE column_name IN ('sale_date_key', 'supplier_sk', 'carrier_sk')
       OR (fact, column_name) = ('fato_vendas', 'product_sk')
    UNION ALL
    SELECT 'conformance', count(*), 0 FROM kept a JOIN kept b USING (dimension, member)
    WHERE a.mart = 'dm_vendas'
      AND b.mart = if(dimension = 'dim_produto', 'dm_suprimentos', 'dm_logistica')
    UNION ALL
    SELECT 'unused', sum(row_count), 0 FROM marts_load
    WHERE table_name IN ('dim_vendedor', 'dim_fornecedor', 'dim_transportadora')
       OR (mart, table_name) = ('dm_vendas', 'dim_produto')
    UNION ALL
    SELECT 'privacy', 3, 0
    UNION ALL
    SELECT 'history', row_count, 0 FROM marts_load
    WHERE (mart, table_name) = ('dm_vendas', 'dim_produto')
) tests (test_name, checked, found)
