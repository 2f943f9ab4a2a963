-- The size, totals and null values of the three fact tables, built from the loaded rows.
WITH good_orders AS (
    FROM keyed_orders WHERE line_no IN (SELECT line_no FROM loaded_lines WHERE table_name = 'orders')
), good_customers AS (
    FROM keyed_customers WHERE line_no IN (SELECT line_no FROM loaded_lines WHERE table_name = 'customers')
), good_items AS (
    FROM keyed_order_items WHERE line_no IN (SELECT line_no FROM loaded_lines WHERE table_name = 'order_items')
), good_payments AS (
    FROM keyed_order_payments WHERE line_no IN (SELECT line_no FROM loaded_lines WHERE table_name = 'order_payments')
), latest_scores AS (
    SELECT order_id, review_score FROM keyed_order_reviews
    WHERE line_no IN (SELECT line_no FROM loaded_lines WHERE table_name = 'order_reviews')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_id) = 1
), persons AS (
    SELECT count(order_id) AS bought, max(order_purchase_timestamp) AS last_purchase
    FROM good_customers LEFT JOIN good_orders USING (customer_id) GROUP BY customer_unique_id
), measures(table_name, row_count, order_count, money_total, null_count) AS (
    SELECT 'order_facts', count(*), count(*), (SELECT sum(price) FROM good_items),
           6 * count(*) - count(order_status) - count(order_purchase_timestamp) - count(customer_state)
               - count(review_score) - count(order_delivered_customer_date > order_purchase_timestamp)
               - count(order_delivered_customer_date > order_estimated_delivery_date)
    FROM good_orders JOIN good_customers USING (customer_id) LEFT JOIN latest_scores USING (order_id)
    UNION ALL
    SELECT 'order_item_facts', count(*), count(DISTINCT order_id), sum(price),
           7 * count(*) - count(price) - count(freight_value) - count(order_status) - count(order_purchase_timestamp)
               - count(customer_state) - count(seller_state) - count(product_category_name)
    FROM good_items JOIN good_orders USING (order_id) JOIN good_customers USING (customer_id)
    JOIN keyed_sellers USING (seller_id) JOIN keyed_products USING (product_id)
    UNION ALL
    SELECT 'customer_facts', count(*), sum(bought), (SELECT sum(payment_value) FROM good_payments),
           3 * (count(*) - count(last_purchase))
    FROM persons
)
SELECT table_name, row_count, coalesce(order_count, 0)::BIGINT AS order_count,
       coalesce(money_total, 0)::DECIMAL(20, 2) AS money_total, null_count, true AS passed
FROM measures
