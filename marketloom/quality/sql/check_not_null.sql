-- The null text keys, and the null links to customers and orders.
SELECT table_name, column_name, line_no
FROM fields
WHERE value IS NULL AND (role = 'key' AND data_type = 'string' OR parent_table IN ('customers', 'orders'))
