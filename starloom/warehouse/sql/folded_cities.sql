-- Every city name in any source, with its key without case, accents and ligatures.
-- uses: municipality_file_read
SELECT written,
       strip_accents(lower(written)).replace('ß', 'ss').replace('æ', 'ae').replace('œ', 'oe')
           AS city_key
FROM (
    SELECT ship_city FROM export_orders
    UNION SELECT nome_cidade FROM logradouros
    UNION SELECT city FROM municipality_file_read
) cities (written)
