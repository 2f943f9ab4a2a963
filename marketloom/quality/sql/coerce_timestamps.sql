-- Blank, readable and unreadable values per time column.
SELECT table_name, column_name, count(line_no) - count(filled) AS blank_rows, count(value) AS parsed_rows,
       count(filled) - count(value) AS coerced_rows, min(value)::TIMESTAMP AS earliest, max(value)::TIMESTAMP AS latest
FROM declared d LEFT JOIN fields USING (table_name, column_name)
WHERE d.data_type = 'timestamp_ntz'
GROUP BY ALL
