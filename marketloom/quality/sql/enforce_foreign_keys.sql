-- Orphans per foreign key.
SELECT table_name, column_name, d.parent_table, count(f.value) AS checked_rows, count(o.value) AS orphan_rows,
       count(DISTINCT o.value) AS orphan_keys, orphan_rows = 0 AS passed
FROM declared d
LEFT JOIN fields f USING (table_name, column_name)
LEFT JOIN orphan_fields o USING (table_name, column_name, line_no)
WHERE d.parent_table IS NOT NULL
GROUP BY table_name, column_name, d.parent_table
