-- One row per session; a flagged window is one that has a sixth message.
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY session_id, time_bucket(INTERVAL 30 SECOND, arrived_at)) AS place
    FROM valid_messages
)
SELECT session_id, count(*) AS event_count, min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       arg_max(event_type, message_offset) AS last_event_type, count(*) FILTER (place = 6) AS flagged_windows,
       IF(flagged_windows > 0, 'SUSPICIOUS (bot-like)', 'normal') AS status
FROM placed
GROUP BY session_id
