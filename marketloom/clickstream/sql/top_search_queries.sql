-- Each day's ten queries with the most sessions.
WITH searched AS (
    SELECT timezone('UTC', event_time)::DATE AS search_date, lower(trim(search_query, ' ')) AS query,
           count(DISTINCT session_id) AS session_count, count(*) AS search_count
    FROM distinct_clicks WHERE event_type = 'search' AND query <> '' GROUP BY search_date, query
)
SELECT search_date,
       (row_number() OVER (PARTITION BY search_date ORDER BY session_count DESC, query))::INTEGER AS query_rank,
       query, session_count, search_count
FROM searched
QUALIFY query_rank <= 10
