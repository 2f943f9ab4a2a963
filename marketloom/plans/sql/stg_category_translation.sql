-- The loaded lookup lines, and each category they lack as its own translation.
SELECT * EXCLUDE line_no FROM keyed_category_translation
WHERE line_no IN (SELECT line_no FROM loaded_lines WHERE table_name = 'category_translation')
UNION ALL
SELECT name, name FROM patched_categories
