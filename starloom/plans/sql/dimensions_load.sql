-- uses: dim_locality_domestic, dim_locality_destination, product_members, customer_members
-- uses: supplier_members, seller_members, carrier_members
SELECT *, row_count - home_rows AS other_rows
FROM (
    SELECT 'dim_localidade', count(*), count(*) FILTER (country = 'Brasil')
    FROM (FROM dim_locality_domestic UNION ALL BY NAME FROM dim_locality_destination)
    UNION ALL
    SELECT 'dim_produto', count(*), count(*) FILTER (origin = 'RETAIL') FROM product_members
    UNION ALL
    SELECT 'dim_cliente', count(*), count(*) FILTER (origin = 'RETAIL') FROM customer_members
    UNION ALL
    SELECT 'dim_fornecedor', count(*), count(*) FILTER (origin = 'RETAIL') FROM supplier_members
    UNION ALL
    SELECT 'dim_vendedor', count(*), count(*) FROM seller_members
    UNION ALL
    SELECT 'dim_transportadora', count(*), count(*) FROM carrier_members
) census (table_name, row_count, home_rows)
