-- The first message of each event id, and every message without one.
SELECT message_offset, event_id, session_id, event_type, event_time
FROM valid_messages
QUALIFY event_id IS NULL OR message_offset = min(message_offset) OVER (PARTITION BY event_id)
