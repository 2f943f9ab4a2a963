-- Each valid message with what the order tables know of its ids.
SELECT message_offset, session_id, event_type, customer_state, category,
       m.customer_id IS DISTINCT FROM c.customer_id OR m.product_id IS DISTINCT FROM p.product_id AS unknown_reference
FROM valid_messages m
LEFT JOIN keyed_customers c ON c.customer_id = m.customer_id
LEFT JOIN product_categories p ON p.product_id = m.product_id
