-- One row per purchase month and category.
WITH monthly AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month_start,
           coalesce(category, 'unknown') AS category,
           count(*) AS units, count(DISTINCT order_id) AS order_count,
           coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue
    FROM keyed_order_items JOIN keyed_orders USING (order_id) LEFT JOIN product_categories USING (product_id)
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY 1, 2
)
SELECT m.*, m.revenue::DOUBLE / nullif(sum(m.revenue) OVER (PARTITION BY m.month_start), 0)::DOUBLE AS revenue_share,
       coalesce(p.revenue, 0)::DECIMAL(20, 2) AS previous_revenue
FROM monthly m LEFT JOIN monthly p ON p.category = m.category AND p.month_start + INTERVAL 1 MONTH = m.month_start
