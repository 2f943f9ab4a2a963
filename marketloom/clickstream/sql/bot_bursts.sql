-- For every event, its session's events in the 30 seconds from it.
WITH spans AS (
    SELECT session_id, event_time,
           count(*) OVER (PARTITION BY session_id ORDER BY epoch_us(event_time)
                          RANGE BETWEEN CURRENT ROW AND 29999999 FOLLOWING) AS ahead,
           count(*) OVER (PARTITION BY session_id, time_bucket(INTERVAL 30 SECOND, event_time)) AS in_window
    FROM click_events
)
SELECT session_id, max(ahead) AS peak_count, first(event_time ORDER BY ahead DESC, event_time) AS peak_start,
       max(in_window) AS window_peak, window_peak <= 5 AS missed_by_windows
FROM spans
GROUP BY session_id
HAVING peak_count > 5
