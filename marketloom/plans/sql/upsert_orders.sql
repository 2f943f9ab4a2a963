-- Per order the latest export, and within it the first line, compared with the row of the orders file.
WITH merged AS (
    SELECT * EXCLUDE line_no
    FROM (FROM typed_order_changes WHERE order_id IS NOT NULL UNION ALL BY NAME FROM keyed_orders)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY export_date DESC NULLS LAST, line_no) = 1
), unchanged AS (
    SELECT * EXCLUDE export_date FROM merged INTERSECT SELECT * EXCLUDE line_no FROM keyed_orders
)
SELECT *, CASE WHEN order_id IN (SELECT order_id FROM unchanged) THEN 'unchanged'
               WHEN order_id IN (SELECT order_id FROM keyed_orders) THEN 'updated'
               ELSE 'inserted' END AS action
FROM merged
