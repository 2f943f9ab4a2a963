-- One row per order.
SELECT order_id, order_status, order_purchase_timestamp::DATE AS purchase_date, customer_unique_id, customer_state,
       (SELECT count(*) FROM keyed_order_items WHERE order_id = o.order_id) AS item_count,
       (SELECT coalesce(sum(price), 0) FROM keyed_order_items WHERE order_id = o.order_id)::DECIMAL(20, 2)
           AS item_total,
       (SELECT coalesce(sum(freight_value), 0) FROM keyed_order_items WHERE order_id = o.order_id)::DECIMAL(20, 2)
           AS freight_total,
       (SELECT coalesce(sum(payment_value), 0) FROM keyed_order_payments WHERE order_id = o.order_id)::DECIMAL(20, 2)
           AS paid_total,
       (SELECT review_score FROM keyed_order_reviews WHERE order_id = o.order_id
        ORDER BY review_answer_timestamp DESC NULLS LAST, line_no LIMIT 1) AS review_score,
       (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INTEGER AS delivery_days,
       order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS is_late
FROM keyed_orders o LEFT JOIN keyed_customers USING (customer_id)
