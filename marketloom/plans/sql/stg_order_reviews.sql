-- The loaded order reviews.
SELECT * EXCLUDE line_no FROM keyed_order_reviews
WHERE line_no IN (SELECT line_no FROM loaded_lines WHERE table_name = 'order_reviews')
