-- The product categories without a lookup line.
SELECT value AS product_category_name, count(DISTINCT line_key) AS product_count
FROM orphan_fields JOIN lines USING (table_name, line_no)
WHERE table_name = 'products'
GROUP BY value
