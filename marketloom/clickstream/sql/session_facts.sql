-- One row per session.
SELECT session_id, first(customer_id ORDER BY event_time, event_id) FILTER (customer_id IS NOT NULL) AS customer_id,
       min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS event_count,
       count(*) FILTER (event_type = 'page_view') AS page_views,
       count(*) FILTER (event_type = 'search') AS searches,
       count(*) FILTER (event_type = 'add_to_cart') AS cart_adds,
       count(*) FILTER (event_type = 'remove_from_cart') AS cart_removals,
       count(*) FILTER (event_type = 'checkout') AS checkouts,
       count(DISTINCT product_id) FILTER (event_type = 'page_view') AS products_viewed, bot_like
FROM distinct_clicks JOIN session_flags USING (session_id)
GROUP BY session_id, bot_like
