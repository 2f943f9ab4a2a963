-- One row per number of days late.
SELECT (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INTEGER AS days_late,
       count(*) AS review_count, avg(review_score) AS mean_score, count(*) FILTER (review_score <= 2) AS low_reviews,
       count(review_comment_message) AS commented_reviews
FROM keyed_order_reviews JOIN keyed_orders USING (order_id)
WHERE review_score BETWEEN 1 AND 5
GROUP BY days_late
