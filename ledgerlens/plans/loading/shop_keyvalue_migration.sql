WITH sources (source_name, key_prefix, field_names) AS (
    VALUES ('users', 'user', ['user_id', 'name', 'email', 'created_at']),
           ('categories', 'category', ['category_id', 'name']),
           ('products', 'product', ['product_id', 'name', 'category_id', 'price']),
           ('orders', 'order', ['order_id', 'user_id', 'created_at', 'status']),
           ('order_items', 'order_item', ['order_item_id', 'order_id', 'product_id', 'quantity', 'price'])
),
body AS (
    SELECT * FROM shop_csv_records JOIN sources USING (source_name)
    QUALIFY record_no > min(record_no) OVER (PARTITION BY source_name)
),
records AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^",]*)', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM body
    WHERE regexp_full_match(',' || record_text, '(,("([^"]|"")*"|[^",\r\n]*))+')
      AND len(fields) = len(field_names)
),
latest AS (
    SELECT * FROM records QUALIFY row_number() OVER (PARTITION BY source_name, fields[1] ORDER BY record_no DESC) = 1
)
SELECT key_prefix || ':' || fields[1] AS entity_key, unnest(field_names) AS field_name, unnest(fields) AS field_value
FROM latest
