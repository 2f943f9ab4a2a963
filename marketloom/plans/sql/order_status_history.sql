-- The observations at which an order's status changes, each valid until the next.
WITH observed AS (
    SELECT order_id, order_status, NULL::DATE AS valid_from FROM keyed_orders
    UNION ALL
    SELECT order_id, order_status, export_date FROM typed_order_changes WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id, export_date ORDER BY line_no) = 1
), changed AS (
    FROM observed WINDOW earlier AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER earlier = 1 OR order_status IS DISTINCT FROM lag(order_status) OVER earlier
)
SELECT order_id, (row_number() OVER versions)::INTEGER AS version, order_status, valid_from,
       lead(valid_from) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM changed WINDOW versions AS (PARTITION BY order_id ORDER BY valid_from NULLS FIRST)
