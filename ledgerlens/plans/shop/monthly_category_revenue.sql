SELECT strftime(created_at, '%Y-%m') AS order_month, c.name AS category_name,
       coalesce(sum(quantity::BIGINT * i.price), 0) AS revenue,
       row_number() OVER (PARTITION BY order_month ORDER BY revenue DESC, category_name NULLS LAST)::INT AS place
FROM shop_order_items i
JOIN shop_orders o USING (order_id)
JOIN shop_products p USING (product_id)
JOIN shop_categories c USING (category_id)
GROUP BY order_month, category_name
