WITH purchases AS (
    SELECT DISTINCT user_id, product_id
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL
),
target AS (SELECT user_id FROM purchases GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
SELECT other.user_id AS other_user_id, own.user_id, count(*) AS shared_count,
       list(product_id ORDER BY product_id) AS shared_products
FROM purchases own JOIN purchases other USING (product_id)
WHERE own.user_id = (SELECT user_id FROM target) AND other.user_id <> own.user_id
GROUP BY ALL
