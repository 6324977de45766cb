SELECT row_number() OVER (ORDER BY count(*) DESC, a.product_id, b.product_id)::INT AS place,
       a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_count
FROM shop_orders JOIN shop_order_items a USING (order_id) JOIN shop_order_items b USING (order_id)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id
QUALIFY place <= 10
