-- uses: fact_purchases, product_members, supplier_members
SELECT 'product' AS dimension, product_id AS member_id, product_name AS member_name,
       count(*) AS purchase_lines, sum(gross)::DECIMAL(24, 2) AS gross
FROM fact_purchases JOIN product_members USING (product_id) WHERE origin = 'RETAIL' GROUP BY ALL
UNION ALL
SELECT 'supplier', supplier_id, supplier_name, count(*), sum(gross)::DECIMAL(24, 2)
FROM fact_purchases JOIN supplier_members USING (supplier_id) WHERE origin = 'RETAIL' GROUP BY ALL
