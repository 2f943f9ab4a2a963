-- One row per seller.
WITH sold AS (
    FROM keyed_order_items JOIN keyed_orders USING (order_id)
), scored AS (
    SELECT DISTINCT seller_id, review_id, review_score
    FROM sold JOIN keyed_order_reviews USING (order_id) WHERE review_score BETWEEN 1 AND 5
)
SELECT s.seller_id, seller_state, count(DISTINCT order_id) AS order_count, count(order_id) AS units,
       coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue,
       count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS late_units,
       (SELECT count(*) FROM scored WHERE seller_id = s.seller_id) AS review_count,
       (SELECT avg(review_score) FROM scored WHERE seller_id = s.seller_id) AS mean_score
FROM keyed_sellers s LEFT JOIN sold USING (seller_id)
GROUP BY s.seller_id, seller_state
