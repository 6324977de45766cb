SELECT product_id, category_id, price, row_number() OVER (ORDER BY price, product_id) AS overall_place,
       CASE WHEN category_id IS NOT NULL
            THEN row_number() OVER (PARTITION BY category_id ORDER BY price, product_id) END AS category_place
FROM shop_products
WHERE price IS NOT NULL
