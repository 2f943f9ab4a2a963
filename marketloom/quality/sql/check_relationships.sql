-- The orphans of every foreign key but those from items to products and sellers.
SELECT table_name, line_no, column_name, parent_table, value AS orphan_value
FROM orphan_fields
WHERE parent_table NOT IN ('products', 'sellers')
