WITH purchases AS (
    SELECT DISTINCT user_id, product_id
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT user_id, count(*) AS product_count, list(product_id ORDER BY product_id) AS product_ids
FROM purchases
GROUP BY user_id
