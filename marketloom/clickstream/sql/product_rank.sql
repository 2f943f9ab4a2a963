-- Twenty iterations of weighted PageRank over the steps between product pages.
WITH RECURSIVE views AS (
    SELECT session_id, product_id,
           lag(product_id) OVER (PARTITION BY session_id ORDER BY event_time, event_id) AS origin
    FROM distinct_clicks WHERE event_type = 'page_view' AND product_id IS NOT NULL
), links AS (
    SELECT origin, product_id, count(DISTINCT session_id) AS weight,
           weight / sum(weight) OVER (PARTITION BY origin) AS part
    FROM views WHERE origin <> product_id GROUP BY origin, product_id
), nodes AS (
    SELECT product_id, count(*) OVER () AS n, product_id NOT IN (SELECT origin FROM links) AS dead_end
    FROM views GROUP BY product_id
), ranks AS (
    SELECT 0 AS iteration, *, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, product_id, n, dead_end,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(IF(dead_end, score, 0)) OVER () / n)
    FROM ranks LEFT JOIN (
        SELECT l.product_id, sum(r.score * part) AS received
        FROM ranks r JOIN links l ON origin = r.product_id GROUP BY 1
    ) USING (product_id)
    WHERE iteration < 20
)
SELECT product_id, (SELECT count(*) FROM links WHERE product_id = ranks.product_id) AS in_links, score
FROM ranks
WHERE iteration = 20
