-- The loaded order payments.
SELECT * EXCLUDE line_no FROM keyed_order_payments
WHERE line_no IN (SELECT line_no FROM loaded_lines WHERE table_name = 'order_payments')
