SELECT 'product_category' AS relation, product_id AS child_id, category_id AS parent_id
FROM shop_products ANTI JOIN shop_categories USING (category_id) WHERE category_id IS NOT NULL
UNION ALL
SELECT 'item_order', order_item_id, order_id
FROM shop_order_items ANTI JOIN shop_orders USING (order_id) WHERE order_id IS NOT NULL
UNION ALL
SELECT 'item_product', order_item_id, product_id
FROM shop_order_items ANTI JOIN shop_products USING (product_id) WHERE product_id IS NOT NULL
UNION ALL
SELECT 'student_group', s.row_id, s.group_id
FROM roster_rows s ANTI JOIN roster_rows g ON g.entity = 'GROUP' AND g.row_id = s.group_id
WHERE s.entity = 'STUDENT' AND s.group_id IS NOT NULL
