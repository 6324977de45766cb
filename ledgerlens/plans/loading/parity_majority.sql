SELECT count(*) FILTER (quantity % 2 = 0) AS even_count, count(*) FILTER (quantity % 2 <> 0) AS odd_count,
       CASE WHEN even_count > odd_count THEN 'TRUE' WHEN even_count < odd_count THEN 'FALSE' ELSE 'EQUAL' END AS verdict
FROM shop_order_items
