-- Incomplete and repeated keys per table.
SELECT table_name, count(line_no) - count(line_key) AS null_key_rows,
       count(DISTINCT line_key) FILTER (repeated) AS repeated_keys,
       count(line_key) - count(DISTINCT line_key) AS surplus_rows,
       null_key_rows = 0 AND repeated_keys = 0 AND surplus_rows = 0 AS passed
FROM declared_tables LEFT JOIN lines USING (table_name)
GROUP BY table_name
