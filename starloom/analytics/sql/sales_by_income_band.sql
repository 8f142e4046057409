-- uses: versioned_sales, scd2_customer_history
SELECT buyer.income_band AS band_at_sale, h.income_band AS band_now,
       count(DISTINCT customer_id) AS customers, count(*) AS sale_lines,
       sum(net)::DECIMAL(24, 2) AS revenue
FROM versioned_sales JOIN scd2_customer_history h USING (origin, customer_id)
WHERE origin = 'RETAIL' AND h.is_current
GROUP BY ALL
