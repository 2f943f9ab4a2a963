-- One row per session and 30-second window of event time, over the messages that came on time.
SELECT session_id, time_bucket(INTERVAL 30 SECOND, event_time) AS window_start,
       window_start + INTERVAL 30 SECOND AS window_end, count(*) AS event_count,
       string_agg(event_type, ',' ORDER BY event_time, message_offset) AS event_types,
       IF(count(*) > 5, 'SUSPICIOUS (bot-like)', 'normal') AS status
FROM valid_messages
WHERE abs(epoch_us(arrived_at) - epoch_us(event_time)) <= 600000000
GROUP BY session_id, window_start
