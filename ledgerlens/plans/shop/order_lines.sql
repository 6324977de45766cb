SELECT order_item_id, order_id, user_id, created_at, status, product_id, p.name AS product_name, quantity,
       i.price AS sale_price, p.price AS catalog_price, (quantity::BIGINT * i.price)::DECIMAL(38, 2) AS line_total
FROM shop_order_items i JOIN shop_orders USING (order_id) JOIN shop_products p USING (product_id)
