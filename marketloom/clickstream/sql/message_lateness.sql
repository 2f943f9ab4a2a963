-- One row per arrival date.
WITH judged AS (
    SELECT timezone('UTC', arrived_at)::DATE AS arrival_date, epoch_us(arrived_at) - epoch_us(event_time) AS delay,
           event_time < max(event_time) OVER (PARTITION BY session_id ORDER BY message_offset) AS is_behind,
           event_id IS NOT NULL AND message_offset > min(message_offset) OVER (PARTITION BY event_id) AS is_resent
    FROM valid_messages
)
SELECT arrival_date, count(*) AS message_count, count(*) FILTER (delay IS NULL) AS untimed,
       count(*) FILTER (delay < 0) AS early, count(*) FILTER (delay > 30000000) AS over_30_seconds,
       count(*) FILTER (delay > 600000000) AS over_10_minutes, count(*) FILTER (is_behind) AS out_of_order,
       count(*) FILTER (is_resent) AS resent
FROM judged
GROUP BY arrival_date
