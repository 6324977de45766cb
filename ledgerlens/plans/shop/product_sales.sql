SELECT product_id, coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(quantity::BIGINT * price), 0) AS revenue
FROM shop_order_items
WHERE product_id IS NOT NULL
GROUP BY product_id
