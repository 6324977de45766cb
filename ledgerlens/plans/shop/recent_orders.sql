WITH lines AS (
    SELECT order_id,
           list({order_item_id: order_item_id, product_id: product_id, product_name: p.name, quantity: quantity,
                 price: i.price, catalog_price: p.price} ORDER BY order_item_id) AS items
    FROM shop_order_items i JOIN shop_products p USING (product_id)
    GROUP BY order_id
)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, order_id DESC)::INT AS place,
       order_id, created_at, status, coalesce(items, []) AS order_items
FROM shop_orders LEFT JOIN lines USING (order_id)
WHERE user_id IS NOT NULL
QUALIFY place <= 10
