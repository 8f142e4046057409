-- Each export order's latest state, with its destination and the rate of its day.
-- uses: country_labels, folded_cities, fx_daily_rates
SELECT o.*, if(city_key IS NULL, NULL, c.country) AS country,
       if(city_key IS NULL, NULL, coalesce(ship_region, '')) AS region, city_key, buy_rate AS rate,
       coalesce(year(order_date) BETWEEN 1996 AND 2026, false)
           AND coalesce(year(shipped_date) BETWEEN 1996 AND 2026, true) AS well_dated
FROM export_orders o
LEFT JOIN country_labels c ON source_label = ship_country
LEFT JOIN folded_cities ON written = ship_city AND ship_country IS NOT NULL
LEFT JOIN fx_daily_rates ON rate_date = order_date
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC) = 1
