-- One row per session and 30-second window of event time.
SELECT session_id, time_bucket(INTERVAL 30 SECOND, event_time) AS window_start,
       window_start + INTERVAL 30 SECOND AS window_end, count(*) AS event_count,
       string_agg(event_type, ',' ORDER BY event_time, event_id) AS event_types,
       IF(count(*) > 5, 'SUSPICIOUS (bot-like)', 'normal') AS status
FROM click_events
GROUP BY session_id, window_start
