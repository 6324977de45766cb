SELECT category_id, row_number() OVER (PARTITION BY category_id ORDER BY price, product_id) AS place,
       c.name AS category_name, product_id, p.name, price
FROM shop_products p JOIN shop_categories c USING (category_id)
WHERE price BETWEEN 50 AND 1000
