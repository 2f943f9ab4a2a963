-- Per session, the first message that is the sixth of its window.
WITH sixth AS (
    FROM valid_messages
    QUALIFY row_number() OVER (PARTITION BY session_id, time_bucket(INTERVAL 30 SECOND, arrived_at)
                               ORDER BY message_offset) = 6
)
SELECT session_id, message_offset, arrived_at AS alerted_at, customer_id, ip_address
FROM sixth
QUALIFY message_offset = min(message_offset) OVER (PARTITION BY session_id)
