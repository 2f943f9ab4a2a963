-- One row per product.
WITH sold AS (
    SELECT product_id FROM keyed_order_items JOIN keyed_orders USING (order_id)
    WHERE order_purchase_timestamp::DATE BETWEEN (SELECT timezone('UTC', min(event_time))::DATE FROM click_events)
                                             AND (SELECT timezone('UTC', max(event_time))::DATE FROM click_events)
)
SELECT p.product_id, product_category_name,
       count(*) FILTER (event_type = 'page_view' AND NOT bot_like) AS page_views,
       count(*) FILTER (event_type = 'add_to_cart' AND NOT bot_like) AS cart_adds,
       count(*) FILTER (event_type = 'checkout' AND NOT bot_like) AS checkouts,
       count(*) FILTER (event_type = 'page_view' AND bot_like) AS bot_views,
       (SELECT count(*) FROM sold WHERE product_id = p.product_id) AS units_sold
FROM keyed_products p LEFT JOIN (FROM distinct_clicks JOIN session_flags USING (session_id)) USING (product_id)
GROUP BY p.product_id, product_category_name
