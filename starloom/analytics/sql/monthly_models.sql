-- Trend and December effect per retail product, and for all together where product_id is null.
-- With a single indicator, the trend is the slope pooled within December and within the rest.
-- uses: sales_lines
WITH revenue AS (
    SELECT product_id, date_trunc('month', sale_date)::DATE AS first_day, sum(net) AS net
    FROM sales_lines WHERE origin = 'RETAIL' GROUP BY first_day, ROLLUP (product_id)
), series AS (
    SELECT product_id, first_day, month(first_day) = 12 AS december, coalesce(net, 0)::DOUBLE AS y,
           row_number() OVER (PARTITION BY product_id ORDER BY first_day) - 1 AS t
    FROM (
        SELECT product_id, first_day, sum(net) AS net
        FROM (
            FROM revenue
            UNION ALL BY NAME
            SELECT product_id, unnest((SELECT list(DISTINCT first_day) FROM revenue)) AS first_day
            FROM (SELECT DISTINCT product_id FROM revenue)
        )
        GROUP BY ALL
    )
), centred AS (
    SELECT *, t - avg(t) OVER season AS dt, y - avg(y) OVER season AS dy
    FROM series WINDOW season AS (PARTITION BY product_id, december)
), models AS (
    SELECT product_id, sum(dt * dy) / sum(dt * dt) AS trend,
           avg(y) FILTER (NOT december) - trend * avg(t) FILTER (NOT december) AS usual_level,
           avg(y) FILTER (december) - trend * avg(t) FILTER (december) AS december_level,
           if(min(y) = max(y), NULL,
              1 - (sum(dy * dy) - trend * sum(dt * dy)) / nullif(count(*) * var_pop(y), 0)) AS r2,
           max(t) AS last_t, max(first_day) AS last_month
    FROM centred GROUP BY product_id HAVING count(*) >= 3
)
SELECT product_id, months_ahead, strftime(last_month + to_months(months_ahead), '%Y-%m') AS period,
       trend * (last_t + months_ahead)
           + coalesce(if(period LIKE '%-12', december_level, NULL), usual_level, december_level)
           AS forecast,
       trend, coalesce(december_level - usual_level, 0) AS december_effect, r2
FROM (SELECT *, unnest([1, 2, 3]) AS months_ahead FROM models)
