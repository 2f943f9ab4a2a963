-- The readings of the landed tables that the other statements build on (DuckDB).
WITH null_tokens(tokens) AS (
    SELECT ['', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
            '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null']
),
declared(table_name, position, column_name, data_type, max_length, role, parent_table) AS (
    VALUES ('category_translation', 1, 'product_category_name', 'string', 100, 'key', NULL),
           ('category_translation', 2, 'product_category_name_english', 'string', 100, NULL, NULL),
           ('customers', 1, 'customer_id', 'string', 32, 'key', NULL),
           ('customers', 2, 'customer_unique_id', 'string', 32, 'required', NULL),
           ('customers', 3, 'customer_zip_code_prefix', 'string', 10, NULL, NULL),
           ('customers', 4, 'customer_city', 'string', 100, NULL, NULL),
           ('customers', 5, 'customer_state', 'string', 2, NULL, NULL),
           ('sellers', 1, 'seller_id', 'string', 32, 'key', NULL),
           ('sellers', 2, 'seller_zip_code_prefix', 'string', 10, NULL, NULL),
           ('sellers', 3, 'seller_city', 'string', 100, NULL, NULL),
           ('sellers', 4, 'seller_state', 'string', 2, NULL, NULL),
           ('products', 1, 'product_id', 'string', 32, 'key', NULL),
           ('products', 2, 'product_category_name', 'string', 100, NULL, 'category_translation'),
           ('products', 3, 'product_name_length', 'int', NULL, NULL, NULL),
           ('products', 4, 'product_description_length', 'int', NULL, NULL, NULL),
           ('products', 5, 'product_photos_qty', 'int', NULL, NULL, NULL),
           ('products', 6, 'product_weight_g', 'int', NULL, NULL, NULL),
           ('products', 7, 'product_length_cm', 'int', NULL, NULL, NULL),
           ('products', 8, 'product_height_cm', 'int', NULL, NULL, NULL),
           ('products', 9, 'product_width_cm', 'int', NULL, NULL, NULL),
           ('orders', 1, 'order_id', 'string', 32, 'key', NULL),
           ('orders', 2, 'customer_id', 'string', 32, 'required', 'customers'),
           ('orders', 3, 'order_status', 'string', 20, NULL, NULL),
           ('orders', 4, 'order_purchase_timestamp', 'timestamp_ntz', NULL, NULL, NULL),
           ('orders', 5, 'order_approved_at', 'timestamp_ntz', NULL, NULL, NULL),
           ('orders', 6, 'order_delivered_carrier_date', 'timestamp_ntz', NULL, NULL, NULL),
           ('orders', 7, 'order_delivered_customer_date', 'timestamp_ntz', NULL, NULL, NULL),
           ('orders', 8, 'order_estimated_delivery_date', 'timestamp_ntz', NULL, NULL, NULL),
           ('order_items', 1, 'order_id', 'string', 32, 'key', 'orders'),
           ('order_items', 2, 'order_item_id', 'int', NULL, 'key', NULL),
           ('order_items', 3, 'product_id', 'string', 32, 'required', 'products'),
           ('order_items', 4, 'seller_id', 'string', 32, 'required', 'sellers'),
           ('order_items', 5, 'shipping_limit_date', 'timestamp_ntz', NULL, NULL, NULL),
           ('order_items', 6, 'price', 'decimal(10,2)', NULL, NULL, NULL),
           ('order_items', 7, 'freight_value', 'decimal(10,2)', NULL, NULL, NULL),
           ('order_payments', 1, 'order_id', 'string', 32, 'key', 'orders'),
           ('order_payments', 2, 'payment_sequential', 'int', NULL, 'key', NULL),
           ('order_payments', 3, 'payment_type', 'string', 20, NULL, NULL),
           ('order_payments', 4, 'payment_installments', 'int', NULL, NULL, NULL),
           ('order_payments', 5, 'payment_value', 'decimal(10,2)', NULL, NULL, NULL),
           ('order_reviews', 1, 'review_id', 'string', 32, 'key', NULL),
           ('order_reviews', 2, 'order_id', 'string', 32, 'required', 'orders'),
           ('order_reviews', 3, 'review_score', 'int', NULL, NULL, NULL),
           ('order_reviews', 4, 'review_comment_title', 'string', NULL, NULL, NULL),
           ('order_reviews', 5, 'review_comment_message', 'string', NULL, NULL, NULL),
           ('order_reviews', 6, 'review_creation_date', 'timestamp_ntz', NULL, NULL, NULL),
           ('order_reviews', 7, 'review_answer_timestamp', 'timestamp_ntz', NULL, NULL, NULL)
),
declared_tables AS (
    SELECT table_name, count(*)::INTEGER AS column_count, string_agg(column_name, ',' ORDER BY position) AS column_list
    FROM declared GROUP BY table_name
),

-- One row per field of every line, with its text, its typed value as text, and its fault.
file_fields(table_name, line_no, header, content) AS (
    SELECT 'category_translation', * FROM raw_category_translation
        UNPIVOT INCLUDE NULLS (content FOR header IN (* EXCLUDE line_no))
    UNION ALL SELECT 'customers', * FROM raw_customers
        UNPIVOT INCLUDE NULLS (content FOR header IN (* EXCLUDE line_no))
    UNION ALL SELECT 'sellers', * FROM raw_sellers
        UNPIVOT INCLUDE NULLS (content FOR header IN (* EXCLUDE line_no))
    UNION ALL SELECT 'products', * FROM raw_products
        UNPIVOT INCLUDE NULLS (content FOR header IN (* EXCLUDE line_no))
    UNION ALL SELECT 'orders', * FROM raw_orders
        UNPIVOT INCLUDE NULLS (content FOR header IN (* EXCLUDE line_no))
    UNION ALL SELECT 'order_items', * FROM raw_order_items
        UNPIVOT INCLUDE NULLS (content FOR header IN (* EXCLUDE line_no))
    UNION ALL SELECT 'order_payments', * FROM raw_order_payments
        UNPIVOT INCLUDE NULLS (content FOR header IN (* EXCLUDE line_no))
    UNION ALL SELECT 'order_reviews', * FROM raw_order_reviews
        UNPIVOT INCLUDE NULLS (content FOR header IN (* EXCLUDE line_no))
    UNION ALL SELECT 'order_changes', * EXCLUDE export_date FROM raw_order_changes
        UNPIVOT INCLUDE NULLS (content FOR header IN (* EXCLUDE (line_no, export_date)))
),
all_fields AS (
    SELECT f.table_name, line_no, d.* EXCLUDE table_name,
           CASE WHEN NOT list_contains(tokens, content) THEN content END AS filled,
           CASE WHEN data_type = 'string' THEN filled
                WHEN data_type = 'timestamp_ntz' THEN
                    CASE WHEN regexp_full_match(filled, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                          AND filled[:4] BETWEEN '1678' AND '2261' THEN try_cast(filled AS TIMESTAMP)::VARCHAR END
                WHEN NOT regexp_full_match(filled, ' *[+-]?\d+(\.\d+)? *') THEN NULL
                WHEN data_type = 'int' THEN try_cast(try_cast(trim(filled) AS DECIMAL(18, 0)) AS INTEGER)::VARCHAR
                ELSE try_cast(try_cast(trim(filled) AS DECIMAL(18, 2)) AS DECIMAL(10, 2))::VARCHAR END AS value,
           CASE WHEN data_type IN ('int', 'decimal(10,2)') AND filled IS NOT NULL AND value IS NULL THEN 'bad_number'
                WHEN length(filled) > max_length THEN 'too_long'
                WHEN role IS NOT NULL AND filled IS NULL THEN 'null_required' END AS fault
    FROM null_tokens, file_fields f
    JOIN declared d ON d.table_name = replace(f.table_name, 'order_changes', 'orders')
                   AND d.column_name = replace(header, '_lenght', '_length')
),
fields AS (FROM all_fields WHERE table_name <> 'order_changes'),

-- One row per line, with its complete key, whether an earlier line has that key, and its first fault.
all_lines AS (
    SELECT *, line_key IS NOT NULL AND line_no > min(line_no) OVER (PARTITION BY table_name, line_key) AS repeated
    FROM (
        SELECT table_name, line_no, map(list(column_name), list(value)) AS v,
               CASE WHEN count_if(role = 'key' AND value IS NULL) = 0
                    THEN list(value ORDER BY position) FILTER (role = 'key') END AS line_key,
               first({'reason': fault, 'column_name': column_name}
                     ORDER BY list_position(['bad_number', 'too_long', 'null_required'], fault), position)
                   FILTER (fault IS NOT NULL) AS first_fault
        FROM all_fields GROUP BY table_name, line_no
    )
),
lines AS (FROM all_lines WHERE table_name <> 'order_changes'),
keyed_lines AS (FROM lines WHERE line_key IS NOT NULL AND NOT repeated),

keyed_category_translation AS (
    SELECT line_no, v['product_category_name'] AS product_category_name,
           v['product_category_name_english'] AS product_category_name_english
    FROM keyed_lines WHERE table_name = 'category_translation'
),
keyed_customers AS (
    SELECT line_no, v['customer_id'] AS customer_id, v['customer_unique_id'] AS customer_unique_id,
           v['customer_zip_code_prefix'] AS customer_zip_code_prefix, v['customer_city'] AS customer_city,
           v['customer_state'] AS customer_state
    FROM keyed_lines WHERE table_name = 'customers'
),
keyed_sellers AS (
    SELECT line_no, v['seller_id'] AS seller_id, v['seller_zip_code_prefix'] AS seller_zip_code_prefix,
           v['seller_city'] AS seller_city, v['seller_state'] AS seller_state
    FROM keyed_lines WHERE table_name = 'sellers'
),
keyed_products AS (
    SELECT line_no, v['product_id'] AS product_id, v['product_category_name'] AS product_category_name,
           v['product_name_length']::INTEGER AS product_name_length,
           v['product_description_length']::INTEGER AS product_description_length,
           v['product_photos_qty']::INTEGER AS product_photos_qty,
           v['product_weight_g']::INTEGER AS product_weight_g,
           v['product_length_cm']::INTEGER AS product_length_cm,
           v['product_height_cm']::INTEGER AS product_height_cm,
           v['product_width_cm']::INTEGER AS product_width_cm
    FROM keyed_lines WHERE table_name = 'products'
),
order_lines AS (
    SELECT table_name, repeated, line_no,
           v['order_id'] AS order_id, v['customer_id'] AS customer_id, v['order_status'] AS order_status,
           v['order_purchase_timestamp']::TIMESTAMP AS order_purchase_timestamp,
           v['order_approved_at']::TIMESTAMP AS order_approved_at,
           v['order_delivered_carrier_date']::TIMESTAMP AS order_delivered_carrier_date,
           v['order_delivered_customer_date']::TIMESTAMP AS order_delivered_customer_date,
           v['order_estimated_delivery_date']::TIMESTAMP AS order_estimated_delivery_date
    FROM all_lines WHERE table_name IN ('orders', 'order_changes')
),
keyed_orders AS (
    SELECT * EXCLUDE (table_name, repeated) FROM order_lines
    WHERE table_name = 'orders' AND order_id IS NOT NULL AND NOT repeated
),
typed_order_changes AS (
    SELECT l.* EXCLUDE (table_name, repeated), export_date
    FROM order_lines l JOIN raw_order_changes USING (line_no) WHERE table_name = 'order_changes'
),
keyed_order_items AS (
    SELECT line_no, v['order_id'] AS order_id, v['order_item_id']::INTEGER AS order_item_id,
           v['product_id'] AS product_id, v['seller_id'] AS seller_id,
           v['shipping_limit_date']::TIMESTAMP AS shipping_limit_date,
           v['price']::DECIMAL(10, 2) AS price, v['freight_value']::DECIMAL(10, 2) AS freight_value
    FROM keyed_lines WHERE table_name = 'order_items'
),
keyed_order_payments AS (
    SELECT line_no, v['order_id'] AS order_id, v['payment_sequential']::INTEGER AS payment_sequential,
           v['payment_type'] AS payment_type, v['payment_installments']::INTEGER AS payment_installments,
           v['payment_value']::DECIMAL(10, 2) AS payment_value
    FROM keyed_lines WHERE table_name = 'order_payments'
),
typed_order_reviews AS (
    SELECT repeated, line_no, v['review_id'] AS review_id, v['order_id'] AS order_id,
           v['review_score']::INTEGER AS review_score, v['review_comment_title'] AS review_comment_title,
           v['review_comment_message'] AS review_comment_message,
           v['review_creation_date']::TIMESTAMP AS review_creation_date,
           v['review_answer_timestamp']::TIMESTAMP AS review_answer_timestamp
    FROM lines WHERE table_name = 'order_reviews'
),
keyed_order_reviews AS (
    SELECT * EXCLUDE repeated FROM typed_order_reviews WHERE review_id IS NOT NULL AND NOT repeated
),
product_categories AS (
    SELECT product_id, coalesce(product_category_name_english, product_category_name) AS category
    FROM keyed_products LEFT JOIN keyed_category_translation USING (product_category_name)
),

-- The load: parents are settled before their children, and every line gets one fate.
sound_keys AS (SELECT table_name, line_key[1] AS id, v FROM keyed_lines WHERE first_fault IS NULL),
patched_categories AS (
    SELECT value AS name FROM fields WHERE parent_table = 'category_translation' AND length(value) <= 100
    EXCEPT SELECT id FROM sound_keys WHERE table_name = 'category_translation'
),
loaded_parent_keys AS (
    SELECT table_name, id FROM sound_keys
    WHERE table_name IN ('category_translation', 'customers', 'sellers', 'products')
    UNION ALL SELECT 'category_translation', name FROM patched_categories
    UNION ALL SELECT table_name, id FROM sound_keys
    WHERE table_name = 'orders' AND v['customer_id'] IN (SELECT id FROM sound_keys WHERE table_name = 'customers')
),
fates AS (
    SELECT table_name, line_no,
           CASE WHEN repeated THEN 'duplicate_key'
                WHEN first_fault IS NOT NULL THEN first_fault.reason
                WHEN orphan_column IS NOT NULL THEN 'orphan' END AS reason,
           CASE WHEN NOT repeated THEN coalesce(first_fault.column_name, orphan_column) END AS column_name
    FROM lines LEFT JOIN (
        SELECT f.table_name, line_no, arg_min(column_name, position) AS orphan_column
        FROM fields f ANTI JOIN loaded_parent_keys p ON p.table_name = f.parent_table AND p.id = f.value
        WHERE parent_table IS NOT NULL AND value IS NOT NULL GROUP BY ALL
    ) USING (table_name, line_no)
),
loaded_lines AS (SELECT table_name, line_no FROM fates WHERE reason IS NULL),
load_counts AS (
    SELECT table_name, count(line_no) AS rows_in,
           count(*) FILTER (reason = 'duplicate_key') AS rows_duplicate,
           count(*) FILTER (reason <> 'duplicate_key') AS rows_rejected,
           IF(table_name = 'category_translation', patches, 0) AS rows_patched,
           count(line_no) FILTER (reason IS NULL) + rows_patched AS rows_out
    FROM declared_tables LEFT JOIN fates USING (table_name), (SELECT count(*) AS patches FROM patched_categories)
    GROUP BY table_name, patches
),
-- Foreign key values that no line of the parent's file holds.
orphan_fields AS (
    SELECT f.* FROM fields f ANTI JOIN lines p ON p.table_name = f.parent_table AND p.line_key[1] = f.value
    WHERE parent_table IS NOT NULL AND value IS NOT NULL
),

json_messages AS (
    SELECT *, try(CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END) AS body FROM click_messages
),
judged_messages AS (
    SELECT *, CASE WHEN coalesce(payload, '') = '' THEN 'empty'
                   WHEN body IS NULL THEN 'not_object'
                   WHEN (body ->> 'session_id') IS NULL THEN 'no_session_id'
                   WHEN (body ->> 'event_type') IS NULL THEN 'no_event_type' END AS reason
    FROM json_messages
),
valid_messages AS (
    SELECT message_offset, arrived_at, body ->> 'event_id' AS event_id, body ->> 'event_type' AS event_type,
           body ->> 'customer_id' AS customer_id, body ->> 'session_id' AS session_id,
           CASE WHEN regexp_full_match(body ->> 'timestamp',
                         '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
                THEN try_cast(body ->> 'timestamp' AS TIMESTAMPTZ) END AS event_time,
           body ->> 'user_agent' AS user_agent, body ->> 'ip_address' AS ip_address,
           body ->> 'product_id' AS product_id, body ->> 'search_query' AS search_query,
           CASE WHEN json_type(body, 'quantity') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(body ->> 'quantity' AS INTEGER) END AS quantity
    FROM judged_messages WHERE reason IS NULL
),
distinct_clicks AS (SELECT DISTINCT * FROM click_events),
session_flags AS (
    SELECT session_id, max(events) > 5 AS bot_like
    FROM (SELECT session_id, count(*) AS events FROM distinct_clicks
          GROUP BY session_id, time_bucket(INTERVAL 30 SECOND, event_time))
    GROUP BY session_id
)
