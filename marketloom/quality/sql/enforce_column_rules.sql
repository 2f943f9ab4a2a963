-- Faulty fields per declared column.
SELECT table_name, column_name,
       count(*) FILTER (fault = 'null_required') AS missing_rows,
       count(*) FILTER (fault = 'too_long') AS too_long_rows,
       count(*) FILTER (fault = 'bad_number') AS bad_number_rows,
       count(fault) = 0 AS passed
FROM declared LEFT JOIN fields USING (table_name, column_name)
GROUP BY ALL
