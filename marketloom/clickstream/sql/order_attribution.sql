-- Per order, its account's latest checkout in the 24 hours up to the purchase.
SELECT order_id, event_id, session_id, event_time AS checkout_at,
       (epoch_us(order_purchase_timestamp) - epoch_us(event_time)) // 1000000 AS lag_seconds
FROM keyed_orders JOIN click_events USING (customer_id)
WHERE event_type = 'checkout' AND epoch_us(order_purchase_timestamp) - epoch_us(event_time) BETWEEN 0 AND 86400000000
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time DESC, event_id DESC) = 1
