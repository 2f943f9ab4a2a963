-- Valid and invalid messages per arrival date.
SELECT timezone('UTC', arrived_at)::DATE AS arrival_date, count(*) - count(reason) AS landed_rows,
       count(reason) AS quarantined_rows, min(message_offset) AS first_offset, max(message_offset) AS last_offset
FROM judged_messages
GROUP BY arrival_date
