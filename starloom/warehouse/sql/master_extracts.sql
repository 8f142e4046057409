-- uses: country_labels
SELECT m.* REPLACE (c.country AS country),
       extracted_on = min(extracted_on) OVER master AS is_first,
       extracted_on = max(extracted_on) OVER master AS is_last
FROM (SELECT DISTINCT * FROM export_masters) m
LEFT JOIN country_labels c ON source_label = m.country
WINDOW master AS (PARTITION BY entity, master_id)
