-- One row per unit sold.
SELECT order_id, order_item_id, product_id, seller_id, price, freight_value, order_status,
       order_purchase_timestamp::DATE AS purchase_date, customer_state, seller_state, category
FROM keyed_order_items
LEFT JOIN keyed_orders USING (order_id)
LEFT JOIN keyed_customers USING (customer_id)
LEFT JOIN keyed_sellers USING (seller_id)
LEFT JOIN product_categories USING (product_id)
