SELECT status, count(*) AS order_count, row_number() OVER (ORDER BY count(*) DESC, status NULLS LAST)::INT AS place
FROM shop_orders
WHERE created_at >= TIMESTAMP '2024-03-15 14:30:00' AND created_at < TIMESTAMP '2024-10-01 00:00:00'
GROUP BY status
