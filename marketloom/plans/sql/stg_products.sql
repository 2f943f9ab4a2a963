-- The loaded products.
SELECT * EXCLUDE line_no FROM keyed_products
WHERE line_no IN (SELECT line_no FROM loaded_lines WHERE table_name = 'products')
