-- The size of each typed table.
SELECT table_name, column_count, count(DISTINCT line_no) AS row_count, count(line_no) - count(value) AS null_count
FROM declared_tables LEFT JOIN fields USING (table_name)
GROUP BY ALL
