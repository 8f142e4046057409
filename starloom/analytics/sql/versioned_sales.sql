-- Every sales line with the product and customer versions of its sale date.
-- uses: sales_lines, scd2_product_history, scd2_customer_history
SELECT s.*, p AS product, c AS buyer
FROM sales_lines s
JOIN scd2_product_history p USING (origin, product_id)
JOIN scd2_customer_history c USING (origin, customer_id)
WHERE sale_date BETWEEN p.valid_from AND coalesce(p.valid_to, 'infinity')
  AND sale_date BETWEEN c.valid_from AND coalesce(c.valid_to, 'infinity')
