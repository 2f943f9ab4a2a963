-- Each cart add with the earliest checkout of its session and product in the next 30 minutes.
SELECT a.event_id, a.session_id, a.product_id, a.event_time AS added_at,
       c.event_id AS checkout_event_id, c.event_time AS checkout_at
FROM (FROM click_events WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL) a
LEFT JOIN (FROM click_events WHERE event_type = 'checkout') c
    ON c.session_id = a.session_id AND c.product_id = a.product_id
   AND c.event_time BETWEEN a.event_time AND a.event_time + INTERVAL 30 MINUTE
QUALIFY row_number() OVER (PARTITION BY a.event_id ORDER BY c.event_time, c.event_id) = 1
