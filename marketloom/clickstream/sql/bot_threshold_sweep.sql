-- Each session's peak window count, tried as the threshold.
WITH sessions AS (
    SELECT max(events) AS peak, sum(events) AS events
    FROM (SELECT session_id, count(*) AS events FROM click_events
          GROUP BY session_id, time_bucket(INTERVAL 30 SECOND, event_time))
    GROUP BY session_id
)
SELECT threshold, count(peak) AS flagged_sessions, coalesce(sum(events), 0)::BIGINT AS flagged_events,
       count(peak) / (SELECT count(*) FROM sessions) AS session_share
FROM (SELECT DISTINCT peak AS threshold FROM sessions) LEFT JOIN sessions ON peak > threshold
GROUP BY threshold
