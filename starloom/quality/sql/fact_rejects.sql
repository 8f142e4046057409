-- uses: screened_retail_lines, screened_export_lines, screened_purchase_lines, latest_orders
SELECT * FROM (
    SELECT 'retail', id_itemvenda, id_produto, reason FROM screened_retail_lines
    UNION ALL SELECT 'export', order_id, product_id, reason FROM screened_export_lines
    UNION ALL SELECT 'purchases', id_itemcompra, id_produto, reason FROM screened_purchase_lines
    UNION ALL SELECT 'deliveries', order_id, NULL,
                     CASE WHEN NOT well_dated THEN 'bad_date' WHEN rate IS NULL THEN 'no_rate' END
              FROM latest_orders
) records (fact, record_id, product_id, reason)
WHERE reason IS NOT NULL
