-- Cities, states and the total.
SELECT CASE grouping(customer_state, customer_city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'total' END AS level,
       customer_state, customer_city, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_unique_id) AS buyer_count, coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue
FROM keyed_order_items JOIN keyed_orders USING (order_id) JOIN keyed_customers USING (customer_id)
GROUP BY ROLLUP (customer_state, customer_city)
