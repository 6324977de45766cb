WITH RECURSIVE baskets AS (
    SELECT DISTINCT order_id, product_id
    FROM shop_order_items JOIN shop_orders USING (order_id)
    WHERE product_id IS NOT NULL
),
occurrences AS (
    SELECT order_id, [product_id] AS product_ids FROM baskets
    UNION ALL
    SELECT order_id, list_append(product_ids, product_id)
    FROM occurrences JOIN baskets USING (order_id)
    WHERE product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id) >= 20
)
SELECT product_ids, len(product_ids)::INT AS set_size, count(*) AS basket_count
FROM occurrences
WHERE len(product_ids) > 1
GROUP BY product_ids
