-- uses: master_extracts
SELECT master_id AS carrier_id, master_name AS carrier_name, phone
FROM master_extracts WHERE is_first AND entity = 'shipper'
