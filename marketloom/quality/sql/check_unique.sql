-- The values of one-column keys that occur on several lines.
SELECT table_name, column_name, value AS repeated_value, count(*) AS occurrences
FROM fields
WHERE role = 'key' AND table_name NOT IN ('order_items', 'order_payments') AND value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
