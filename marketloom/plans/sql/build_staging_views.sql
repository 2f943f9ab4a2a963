-- Each view's declared columns and number of loaded rows.
SELECT 'stg_' || table_name AS view_name, column_list, rows_out AS row_count
FROM declared_tables JOIN load_counts USING (table_name)
