-- uses: fact_sales_export, master_extracts
WITH RECURSIVE sellers AS (
    SELECT master_id AS id, reports_to AS boss,
           (SELECT coalesce(sum(net), 0) FROM fact_sales_export WHERE seller_id = master_id) AS own
    FROM master_extracts WHERE entity = 'employee' AND is_first
), teams (head, member) AS (
    SELECT id, id FROM sellers
    UNION
    SELECT head, id FROM teams JOIN sellers ON boss = member
)
SELECT head AS seller_id, count(*) AS team_size,
       (sum(own) FILTER (member = head))::DECIMAL(24, 2) AS own_revenue,
       sum(own)::DECIMAL(24, 2) AS team_revenue
FROM teams JOIN sellers ON id = member
GROUP BY head
