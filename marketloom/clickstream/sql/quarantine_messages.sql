-- The messages that are not valid.
SELECT message_offset, arrived_at, payload, reason FROM judged_messages WHERE reason IS NOT NULL
