SELECT *, row_number() OVER (ORDER BY price, product_id) AS place FROM shop_products WHERE price >= 50
