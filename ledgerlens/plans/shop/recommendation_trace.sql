WITH purchases AS (
    SELECT DISTINCT user_id, product_id
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL
),
target AS (
    SELECT arg_max(user_id, order_id) AS user_id
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL
),
own AS (SELECT product_id FROM purchases JOIN target USING (user_id)),
shared AS (SELECT * FROM purchases SEMI JOIN own USING (product_id) ANTI JOIN target USING (user_id)),
theirs AS (SELECT DISTINCT product_id FROM purchases SEMI JOIN shared USING (user_id)),
chosen AS (
    SELECT product_id FROM theirs ANTI JOIN own USING (product_id) SEMI JOIN shop_products USING (product_id)
    ORDER BY product_id LIMIT 10
),
steps AS (
    SELECT 'similar' AS step, user_id AS other_user_id, product_id FROM shared
    UNION ALL SELECT 'purchased', NULL, product_id FROM own
    UNION ALL SELECT 'union', NULL, product_id FROM theirs
    UNION ALL SELECT 'result', NULL, product_id FROM chosen
)
SELECT *, (SELECT user_id FROM target) AS user_id FROM steps
