-- A visit starts at an account's first event and after every pause of more than 30 minutes.
WITH marked AS (
    SELECT *, coalesce(epoch_us(event_time)
                       - lag(epoch_us(event_time)) OVER (PARTITION BY customer_id ORDER BY event_time)
                       > 1800000000, true) AS starts_visit
    FROM distinct_clicks WHERE customer_id IS NOT NULL
), numbered AS (
    SELECT *, (count(*) FILTER (starts_visit) OVER (PARTITION BY customer_id ORDER BY event_time))::INTEGER AS visit_no
    FROM marked
)
SELECT customer_id, visit_no, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS event_count,
       count(DISTINCT session_id) AS session_count
FROM numbered
GROUP BY ALL
