-- One row per purchase month and payment type.
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month_start, payment_type, count(*) AS payment_count,
       count(DISTINCT order_id) AS order_count, coalesce(sum(payment_value), 0)::DECIMAL(20, 2) AS paid_total,
       paid_total::DOUBLE / nullif(sum(paid_total) OVER (PARTITION BY month_start), 0)::DOUBLE AS paid_share,
       avg(payment_installments) AS mean_installments
FROM keyed_order_payments JOIN keyed_orders USING (order_id)
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY month_start, payment_type
