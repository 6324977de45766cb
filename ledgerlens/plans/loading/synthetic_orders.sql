SELECT i AS order_id, i % 100 + 1 AS user_id, TIMESTAMP '2025-07-01 00:00:00' - to_minutes(i) AS created_at,
       'completed' AS status
FROM (SELECT unnest(generate_series(1, greatest(count(*), 50000))) AS i FROM shop_orders)
