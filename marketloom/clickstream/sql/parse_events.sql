-- The valid messages as click records.
SELECT * EXCLUDE arrived_at FROM valid_messages
