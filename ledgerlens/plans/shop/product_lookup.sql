SELECT k.product_id, p.product_id IS NOT NULL AS found, name, category_id, price
FROM (SELECT DISTINCT product_id FROM stock_ops) k LEFT JOIN shop_products p ON k.product_id = p.product_id
