-- One row per person.
WITH persons AS (
    SELECT customer_unique_id, count(DISTINCT customer_id) AS account_count, count(DISTINCT order_id) AS order_count,
           min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase,
           ((SELECT max(order_purchase_timestamp) FROM keyed_orders)::DATE - last_purchase::DATE)::INTEGER
               AS recency_days,
           coalesce(sum(payment_value), 0)::DECIMAL(20, 2) AS paid_total
    FROM keyed_customers LEFT JOIN keyed_orders USING (customer_id) LEFT JOIN keyed_order_payments USING (order_id)
    WHERE customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id
)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY paid_total) - 1) // count(*) OVER ())::INTEGER AS spend_quintile FROM persons
