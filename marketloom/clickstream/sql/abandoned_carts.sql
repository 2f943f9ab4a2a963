-- The cart adds that no removal or checkout of their product follows.
SELECT session_id, product_id, count(*) AS add_count, sum(coalesce(quantity, 1))::BIGINT AS quantity,
       max(event_time) AS last_added_at, last(customer_id ORDER BY event_time, event_id) AS customer_id
FROM distinct_clicks a
WHERE event_type = 'add_to_cart' AND product_id IS NOT NULL AND NOT EXISTS (
    FROM click_events c
    WHERE c.session_id = a.session_id AND c.product_id = a.product_id
      AND c.event_type IN ('remove_from_cart', 'checkout') AND (c.event_time, c.event_id) > (a.event_time, a.event_id)
)
GROUP BY session_id, product_id
