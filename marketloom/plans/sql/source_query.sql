-- Orders per status.
SELECT order_status, count(*) AS order_count,
       min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
FROM keyed_orders
GROUP BY order_status
