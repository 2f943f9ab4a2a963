-- What each order's items cost beside what was paid for it.
WITH due AS (
    SELECT order_id, coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS amount
    FROM keyed_order_items GROUP BY order_id
), paid AS (
    SELECT order_id, coalesce(sum(payment_value), 0) AS amount FROM keyed_order_payments GROUP BY order_id
)
SELECT order_id, coalesce(due.amount, 0)::DECIMAL(20, 2) AS amount_due,
       coalesce(paid.amount, 0)::DECIMAL(20, 2) AS amount_paid,
       (amount_paid - amount_due)::DECIMAL(20, 2) AS difference,
       CASE WHEN due.amount IS NULL THEN 'no_items' WHEN paid.amount IS NULL THEN 'no_payments'
            WHEN difference > 0 THEN 'overpaid' ELSE 'underpaid' END AS finding
FROM due FULL JOIN paid USING (order_id)
WHERE due.amount IS DISTINCT FROM paid.amount
