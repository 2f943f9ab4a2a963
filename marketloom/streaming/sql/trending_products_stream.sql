-- The three products with the most viewing sessions in each hour that starts on a quarter.
WITH spread AS (
    SELECT product_id, session_id,
           time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM click_events WHERE event_type = 'page_view' AND product_id IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end,
       (row_number() OVER (PARTITION BY window_start ORDER BY count(DISTINCT session_id) DESC, product_id))::INTEGER
           AS trend_rank,
       product_id, count(DISTINCT session_id) AS session_count
FROM spread
GROUP BY window_start, product_id
QUALIFY trend_rank <= 3
