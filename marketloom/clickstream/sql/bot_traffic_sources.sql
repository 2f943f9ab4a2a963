-- One row per address and user agent that a bot-like session used.
SELECT ip_address, user_agent, count(*) AS event_count, count(*) FILTER (bot_like) AS bot_events,
       count(DISTINCT session_id) AS session_count, count(DISTINCT session_id) FILTER (bot_like) AS bot_sessions,
       max(event_time) AS last_seen
FROM distinct_clicks JOIN session_flags USING (session_id)
GROUP BY ip_address, user_agent
HAVING bot_events > 0
