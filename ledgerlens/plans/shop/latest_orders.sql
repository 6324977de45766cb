SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, order_id DESC)::INT AS place, *
FROM shop_orders
QUALIFY place <= 10
