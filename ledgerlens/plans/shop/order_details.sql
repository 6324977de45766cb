WITH lines AS (
    SELECT order_id, sum(quantity::BIGINT * i.price) AS total,
           list({order_item_id: order_item_id, product_id: product_id,
                 product_name: coalesce(nullif(p.name, ''), 'Unknown Product'), category_id: category_id,
                 catalog_price: p.price, quantity: quantity, price: i.price,
                 line_total: (quantity::BIGINT * i.price)::DECIMAL(38, 2)} ORDER BY order_item_id) AS items
    FROM shop_order_items i LEFT JOIN shop_products p USING (product_id)
    GROUP BY order_id
)
SELECT o.*, coalesce(items, []) AS order_items, coalesce(total, 0) AS order_total
FROM shop_orders o LEFT JOIN lines USING (order_id)
