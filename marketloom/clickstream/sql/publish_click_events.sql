-- Each click as compact JSON without its null or inapplicable keys.
WITH shaped AS (
    SELECT event_id, event_type, customer_id, session_id,
           strftime(timezone('UTC', event_time), '%Y-%m-%dT%H:%M:%S')
               || IF(epoch_us(event_time) % 1000000 = 0, '', strftime(timezone('UTC', event_time), '.%f'))
               || '+00:00' AS "timestamp",
           user_agent, ip_address,
           IF(event_type IN ('page_view', 'add_to_cart', 'remove_from_cart', 'checkout'), product_id, NULL)
               AS product_id,
           IF(event_type = 'search', search_query, NULL) AS search_query,
           IF(event_type IN ('add_to_cart', 'checkout'), quantity, NULL) AS quantity
    FROM click_events
)
SELECT event_id, array_to_string(json_keys(json_merge_patch('{}', to_json(shaped))), ',') AS key_list,
       "timestamp" AS timestamp_text, product_id, search_query, quantity,
       json_merge_patch('{}', to_json(shaped))::VARCHAR AS message
FROM shaped
