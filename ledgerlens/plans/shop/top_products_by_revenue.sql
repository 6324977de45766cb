SELECT row_number() OVER (ORDER BY score DESC, price DESC NULLS LAST, product_id)::INT AS place, *
FROM (
    SELECT p.*, coalesce(sum(quantity::BIGINT * i.price), 0)::DECIMAL(38, 2) AS score
    FROM shop_products p LEFT JOIN shop_order_items i USING (product_id)
    GROUP BY ALL
)
QUALIFY place <= 5
