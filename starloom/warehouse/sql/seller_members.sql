-- uses: master_extracts
SELECT master_id AS seller_id, first_name || ' ' || master_name AS seller_name, job_title, city,
       country, hire_date
FROM master_extracts WHERE is_first AND entity = 'employee'
