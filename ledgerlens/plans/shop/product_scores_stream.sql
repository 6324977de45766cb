WITH scores AS (
    SELECT 'sales' AS metric, product_id, coalesce(sum(quantity), 0)::DECIMAL(38, 2) AS score
    FROM shop_order_items GROUP BY product_id
    UNION ALL
    SELECT 'revenue', product_id, coalesce(sum(quantity::BIGINT * price), 0) FROM shop_order_items GROUP BY product_id
)
SELECT metric,
       row_number() OVER (PARTITION BY metric ORDER BY score DESC, price DESC NULLS LAST, product_id)::INT AS place,
       product_id, name, score
FROM scores JOIN shop_products USING (product_id)
QUALIFY place <= 5
