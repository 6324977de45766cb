WITH products AS (
    SELECT * FROM shop_products WHERE category_id IS NULL OR category_id IN (SELECT category_id FROM shop_categories)
),
items AS (
    SELECT * FROM shop_order_items
    WHERE (order_id IS NULL OR order_id IN (SELECT order_id FROM shop_orders))
      AND (product_id IS NULL OR product_id IN (SELECT product_id FROM products))
)
SELECT table_name, row_key, name, category_id, user_id, created_at, status, order_id, product_id, quantity, price
FROM (
    SELECT 'shop_categories' AS table_name, * RENAME (category_id AS row_key) FROM shop_categories
    UNION ALL BY NAME SELECT 'shop_products' AS table_name, * RENAME (product_id AS row_key) FROM products
    UNION ALL BY NAME SELECT 'shop_orders' AS table_name, * RENAME (order_id AS row_key) FROM shop_orders
    UNION ALL BY NAME SELECT 'shop_order_items' AS table_name, * RENAME (order_item_id AS row_key) FROM items
)
