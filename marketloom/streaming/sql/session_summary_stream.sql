-- One row per session and 30-second window of arrival time.
SELECT session_id, time_bucket(INTERVAL 30 SECOND, arrived_at) AS window_start,
       window_start + INTERVAL 30 SECOND AS window_end, count(*) AS event_count,
       string_agg(event_type, ',' ORDER BY message_offset) AS event_types,
       IF(count(*) > 5, 'SUSPICIOUS (bot-like)', 'normal') AS status
FROM valid_messages
GROUP BY session_id, window_start
