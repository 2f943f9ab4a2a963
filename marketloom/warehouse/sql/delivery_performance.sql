-- One row per route.
WITH deliveries AS (
    SELECT DISTINCT order_id, seller_state, customer_state,
           order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS delivery_days,
           order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS is_late
    FROM keyed_orders
    JOIN keyed_customers USING (customer_id)
    JOIN keyed_order_items USING (order_id)
    JOIN keyed_sellers USING (seller_id)
    WHERE delivery_days IS NOT NULL
)
SELECT seller_state, customer_state, count(*) AS order_count, avg(delivery_days) AS mean_days,
       median(delivery_days) AS median_days, count(*) FILTER (is_late) AS late_orders
FROM deliveries
GROUP BY ALL
