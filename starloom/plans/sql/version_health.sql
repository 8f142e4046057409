-- After an initial load, every member has one version, which is current and has no end.
-- uses: product_members, customer_members
SELECT dimension, origin, count(*) AS members, count(*) AS versions,
       0::BIGINT AS without_one_current, 0::BIGINT AS current_with_end,
       0::BIGINT AS closed_without_end
FROM (
    SELECT 'product' AS dimension, origin FROM product_members
    UNION ALL SELECT 'customer', origin FROM customer_members
)
GROUP BY ALL
