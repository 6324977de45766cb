SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, order_id DESC) AS place,
       order_id, created_at, status
FROM shop_orders
WHERE user_id IS NOT NULL
