-- The loaded sellers.
SELECT * EXCLUDE line_no FROM keyed_sellers
WHERE line_no IN (SELECT line_no FROM loaded_lines WHERE table_name = 'sellers')
