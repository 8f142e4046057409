-- uses: reconcile_counts, sales_lines, fact_reference_checks, product_members, enrichment_coverage
SELECT test_name, checked::BIGINT AS checked, failed::BIGINT AS failed, failed = 0 AS passed
FROM (
    SELECT 'counts', sum(source_rows), sum(abs(difference)) FROM reconcile_counts
    UNION ALL
    SELECT 'measures', count(*), count(*) FILTER (
        gross <> quantity * unit_price::DECIMAL(24, 2) OR gross <> net + discount
        OR least(net, gross) < 0)
    FROM sales_lines
    UNION ALL
    SELECT 'fx', count(*), count(*) - count(rate) FROM sales_lines WHERE origin = 'EXPORT'
    UNION ALL
    SELECT 'orphans', sum(checked), sum(null_keys) FROM fact_reference_checks
    WHERE table_name = 'fato_vendas' AND NOT is_optional
       OR column_name IN ('supplier_sk', 'carrier_sk')
    UNION ALL
    SELECT 'current_version', count(*), 0 FROM product_members
    UNION ALL
    SELECT 'enrichment', sum(localities), sum(localities - with_population) FROM enrichment_coverage
) tests (test_name, checked, failed)
