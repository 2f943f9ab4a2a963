-- Each declared column and its number of non-null typed values.
SELECT table_name, column_name, d.position, d.data_type, count(value) AS filled_rows
FROM declared d LEFT JOIN fields USING (table_name, column_name)
GROUP BY ALL
