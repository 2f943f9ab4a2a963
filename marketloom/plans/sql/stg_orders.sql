-- The loaded orders.
SELECT * EXCLUDE line_no FROM keyed_orders
WHERE line_no IN (SELECT line_no FROM loaded_lines WHERE table_name = 'orders')
