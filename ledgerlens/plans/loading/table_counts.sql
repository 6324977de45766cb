SELECT 'shop_categories' AS table_name, count(*) AS row_count FROM shop_categories
UNION ALL SELECT 'shop_products', count(*) FROM shop_products
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'shop_order_items', count(*) FROM shop_order_items
UNION ALL SELECT 'shop_csv_records', count(*) FROM shop_csv_records
UNION ALL SELECT 'shop_csv_lines', count(*) FROM shop_csv_lines
UNION ALL SELECT 'stock_ops', count(*) FROM stock_ops
UNION ALL SELECT 'roster_rows', count(*) FROM roster_rows
UNION ALL SELECT 'roster_changes', count(*) FROM roster_changes
UNION ALL SELECT 'roster_audit', count(*) FROM roster_audit
UNION ALL SELECT 'schema_objects', count(*) FROM schema_objects
UNION ALL SELECT 'api_requests', count(*) FROM api_requests
UNION ALL SELECT 'task_queue', count(*) FROM task_queue
