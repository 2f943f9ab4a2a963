-- A stretch starts at a session's first event and after every pause of more than 30 minutes.
WITH marked AS (
    SELECT *,
           epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY session_id ORDER BY event_time) AS pause
    FROM click_events
), numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY session_id ORDER BY event_time) AS stretch
    FROM marked
)
SELECT session_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS event_count,
       bool_or(event_type = 'checkout') AS has_checkout
FROM numbered
GROUP BY session_id, stretch
