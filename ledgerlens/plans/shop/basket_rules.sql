WITH baskets AS (
    SELECT DISTINCT order_id, product_id
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE product_id IS NOT NULL
),
members AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS support FROM baskets)
SELECT a.product_id, b.product_id AS also_product_id, count(*) AS basket_count, count(*) / a.support AS confidence,
       count(*) * (SELECT count(DISTINCT order_id) FROM baskets) / (a.support * b.support) AS lift
FROM members a JOIN members b USING (order_id)
WHERE a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.support, b.support
HAVING count(*) >= 5
