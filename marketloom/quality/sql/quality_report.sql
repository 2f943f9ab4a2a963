-- The failures of each declared test on the files as they came.
WITH single_keys AS (
    SELECT table_name, column_name FROM declared
    WHERE role = 'key' AND table_name NOT IN ('order_items', 'order_payments')
), links AS (
    SELECT table_name, column_name FROM declared WHERE parent_table IN ('customers', 'orders')
), tests AS (
    SELECT *, unnest(['unique', 'not_null']) AS test FROM single_keys
    UNION ALL SELECT *, unnest(['not_null', 'relationships']) FROM links
    UNION ALL SELECT 'products', 'product_category_name', 'relationships'
), failed AS (
    SELECT table_name, column_name, 'unique' AS test FROM fields
    WHERE value IS NOT NULL GROUP BY table_name, column_name, value HAVING count(*) > 1
    UNION ALL SELECT table_name, column_name, 'not_null' FROM fields WHERE value IS NULL
    UNION ALL SELECT table_name, column_name, 'relationships' FROM orphan_fields
)
SELECT 'stg_' || table_name AS model, column_name, test, count(failed.test) AS failures,
       IF(failures = 0, 'pass', 'fail') AS status
FROM tests LEFT JOIN failed USING (table_name, column_name, test)
GROUP BY table_name, column_name, test
