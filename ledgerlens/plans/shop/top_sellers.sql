WITH sales AS (
    SELECT product_id, coalesce(sum(quantity::BIGINT * price), 0) AS revenue,
           coalesce(sum(quantity), 0)::BIGINT AS units
    FROM shop_order_items WHERE product_id IS NOT NULL GROUP BY product_id
),
best AS (SELECT row_number() OVER (ORDER BY revenue DESC, product_id)::INT AS place, * FROM sales QUALIFY place <= 10)
SELECT place, product_id, name, revenue, units AS quantity_sold FROM best JOIN shop_products USING (product_id)
