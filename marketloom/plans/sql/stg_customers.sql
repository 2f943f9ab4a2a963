-- The loaded customers.
SELECT * EXCLUDE line_no FROM keyed_customers
WHERE line_no IN (SELECT line_no FROM loaded_lines WHERE table_name = 'customers')
