-- Each known step of an order beside the known step before it.
WITH steps AS (
    SELECT line_key[1] AS order_id, position, column_name AS step, try_cast(value AS TIMESTAMP) AS reached
    FROM fields JOIN keyed_lines USING (table_name, line_no)
    WHERE table_name = 'orders' AND position BETWEEN 4 AND 7 AND value IS NOT NULL
)
SELECT order_id, step, lag(step) OVER timeline AS previous_step,
       date_diff('second', reached, lag(reached) OVER timeline) AS seconds_early
FROM steps WINDOW timeline AS (PARTITION BY order_id ORDER BY position)
QUALIFY seconds_early > 0
