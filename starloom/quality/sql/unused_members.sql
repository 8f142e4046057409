-- uses: product_members, customer_members, supplier_members, seller_members, carrier_members
-- uses: sales_lines, fact_purchases, fact_deliveries
WITH facts AS (
    SELECT origin, product_id, customer_id, seller_id FROM sales_lines
    UNION BY NAME SELECT 'RETAIL' AS origin, product_id, supplier_id FROM fact_purchases
    UNION BY NAME SELECT 'EXPORT' AS origin, customer_id, carrier_id FROM fact_deliveries
)
SELECT 'product' AS dimension, origin, product_id AS member_id, product_name AS member_name
FROM product_members ANTI JOIN facts USING (origin, product_id)
UNION ALL
SELECT 'customer', origin, customer_id, customer_name
FROM customer_members ANTI JOIN facts USING (origin, customer_id)
UNION ALL
SELECT 'supplier', origin, supplier_id, supplier_name
FROM supplier_members ANTI JOIN facts USING (origin, supplier_id)
UNION ALL
SELECT 'seller', 'EXPORT', seller_id, seller_name
FROM seller_members ANTI JOIN facts USING (seller_id)
UNION ALL
SELECT 'carrier', 'EXPORT', carrier_id, carrier_name
FROM carrier_members ANTI JOIN facts USING (carrier_id)
