SELECT order_id, count(order_item_id) AS item_count, coalesce(sum(quantity::BIGINT * price), 0) AS order_total,
       order_total > 1000 AS is_expensive
FROM shop_orders LEFT JOIN shop_order_items USING (order_id)
GROUP BY order_id
