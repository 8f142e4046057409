-- uses: delivery_means
SELECT * EXCLUDE (is_overall, has_carrier) FROM delivery_means WHERE has_carrier
