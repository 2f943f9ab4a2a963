-- Each step needs a strictly earlier event of the step before.
WITH views AS (
    FROM click_events WHERE event_type = 'page_view'
), carts AS (
    FROM click_events e SEMI JOIN views v ON v.session_id = e.session_id AND v.event_time < e.event_time
    WHERE event_type = 'add_to_cart'
), checkouts AS (
    FROM click_events e SEMI JOIN carts c ON c.session_id = e.session_id AND c.event_time < e.event_time
    WHERE event_type = 'checkout'
), sessions AS (
    SELECT session_id, timezone('UTC', min(event_time))::DATE AS session_date FROM click_events GROUP BY session_id
)
SELECT session_date, bot_like, count(*) AS session_count,
       count(*) FILTER (session_id IN (SELECT session_id FROM views)) AS viewed,
       count(*) FILTER (session_id IN (SELECT session_id FROM carts)) AS carted,
       count(*) FILTER (session_id IN (SELECT session_id FROM checkouts)) AS checked_out
FROM sessions JOIN session_flags USING (session_id)
GROUP BY session_date, bot_like
