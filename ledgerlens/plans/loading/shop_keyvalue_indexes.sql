WITH entries (index_key, member, score) AS (
    SELECT 'products:by_price', product_id, coalesce(price, 0)::DECIMAL(38, 2) FROM shop_products
    UNION ALL
    SELECT 'category:' || category_id || ':products', product_id, coalesce(price, 0) FROM shop_products
    UNION ALL
    SELECT 'products:by_sales', product_id, coalesce(sum(quantity), 0)::BIGINT FROM shop_order_items GROUP BY product_id
    UNION ALL
    SELECT 'products:by_revenue', product_id, coalesce(sum(quantity::BIGINT * price), 0)
    FROM shop_order_items GROUP BY product_id
    UNION ALL
    SELECT 'orders:by_time', order_id, epoch(date_trunc('second', created_at))::BIGINT
    FROM shop_orders WHERE created_at IS NOT NULL
    UNION ALL
    SELECT 'user:' || user_id || ':orders', order_id,
           row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, order_id DESC) - 1
    FROM shop_orders
    UNION ALL
    SELECT 'order:' || order_id || ':items', order_item_id, NULL FROM shop_order_items
    UNION ALL
    SELECT DISTINCT 'user:' || user_id || ':purchased', product_id, NULL
    FROM shop_order_items JOIN shop_orders USING (order_id)
)
SELECT * FROM entries WHERE index_key IS NOT NULL AND member IS NOT NULL
