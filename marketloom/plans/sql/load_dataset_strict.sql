-- The rows left after the two repairs, and whether any of them breaks a constraint.
WITH offered AS (
    SELECT table_name,
           repeated OR first_fault IS NOT NULL OR (table_name, line_no) IN (
               SELECT (table_name, line_no) FROM orphan_fields WHERE parent_table <> 'category_translation'
           ) AS violates
    FROM lines WHERE NOT (table_name = 'order_reviews' AND repeated)
    UNION ALL
    SELECT parent_table, length(value) > 100
    FROM orphan_fields WHERE parent_table = 'category_translation' GROUP BY parent_table, value
), counted AS (
    SELECT table_name, count(violates) AS rows_offered, count(*) FILTER (violates) AS rows_violating
    FROM declared_tables LEFT JOIN offered USING (table_name) GROUP BY table_name
)
SELECT *, sum(rows_violating) OVER () = 0 AS accepted, IF(accepted, rows_offered, 0) AS rows_written FROM counted
