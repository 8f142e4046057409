-- Every float in the export tables as a decimal of six significant digits. printf rounds ties
-- to even; the tiny factor moves them away from zero instead.
SELECT stored,
       try_cast(printf('%.5e', stored::DOUBLE * (1 + 1e-14)) AS DECIMAL(32, 16)) AS exact
FROM (
    SELECT freight FROM export_orders
    UNION SELECT unit_price FROM order_details
    UNION SELECT discount FROM order_details
) floats (stored)
