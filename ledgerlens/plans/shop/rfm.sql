SELECT user_id, max(created_at) AS recency, count(DISTINCT order_id) AS frequency,
       coalesce(sum(quantity::BIGINT * price), 0) AS monetary,
       row_number() OVER (ORDER BY monetary DESC, user_id) AS place
FROM shop_orders LEFT JOIN shop_order_items USING (order_id)
WHERE user_id IS NOT NULL
GROUP BY user_id
