-- uses: sales_lines
SELECT origin, product_id, sum(quantity)::BIGINT AS units, sum(net)::DECIMAL(24, 2) AS revenue,
       rank() OVER (ORDER BY units DESC) AS units_rank,
       rank() OVER (ORDER BY revenue DESC) AS revenue_rank, revenue_rank - units_rank AS rank_gap
FROM sales_lines GROUP BY origin, product_id
