-- One row per date from the first purchase to the last.
WITH dated AS (
    SELECT order_id, order_purchase_timestamp::DATE AS purchase_date FROM keyed_orders
), calendar AS (
    SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY))::DATE AS purchase_date
    FROM dated
), daily AS (
    SELECT purchase_date, count(DISTINCT order_id) AS order_count, coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue
    FROM calendar LEFT JOIN dated USING (purchase_date) LEFT JOIN keyed_order_items USING (order_id)
    GROUP BY purchase_date
)
SELECT *, (sum(revenue) OVER (ORDER BY purchase_date ROWS 6 PRECEDING))::DECIMAL(20, 2) AS revenue_7d,
       (sum(revenue) OVER (ORDER BY purchase_date))::DECIMAL(20, 2) AS revenue_to_date
FROM daily
