-- Each event's ids looked up among all lines of the customer and product files.
SELECT event_id, customer_id, product_id,
       customer_id IS NOT NULL AND NOT EXISTS (
           FROM keyed_customers c WHERE c.customer_id = e.customer_id) AS unknown_customer,
       product_id IS NOT NULL AND NOT EXISTS (
           FROM keyed_products p WHERE p.product_id = e.product_id) AS unknown_product
FROM distinct_clicks e
