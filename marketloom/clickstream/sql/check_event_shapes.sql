-- One row per event type and optional field.
WITH checked(event_type, field, belongs, filled) AS (
    SELECT event_type, 'product_id', event_type IN ('page_view', 'add_to_cart', 'remove_from_cart', 'checkout'),
           product_id IS NOT NULL FROM click_events
    UNION ALL
    SELECT event_type, 'search_query', event_type = 'search', search_query IS NOT NULL FROM click_events
    UNION ALL
    SELECT event_type, 'quantity', event_type IN ('add_to_cart', 'checkout'), quantity IS NOT NULL FROM click_events
)
SELECT event_type, field, count(*) AS row_count, count(*) FILTER (belongs AND NOT filled) AS missing_rows,
       count(*) FILTER (filled AND NOT belongs) AS stray_rows
FROM checked
GROUP BY ALL
