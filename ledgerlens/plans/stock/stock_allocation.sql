WITH counts AS (
    SELECT * FROM stock_ops WHERE op = 'SET' AND warehouse IS NOT NULL AND quantity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, warehouse ORDER BY requested_at DESC, op_id DESC) = 1
),
shelves AS (
    SELECT product_id, warehouse, quantity, sum(quantity) OVER (PARTITION BY product_id ORDER BY warehouse) AS last_unit
    FROM counts WHERE quantity > 0
),
buyers AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY requested_at, op_id) AS unit
    FROM (SELECT DISTINCT * FROM stock_ops WHERE op = 'BUY')
)
SELECT op_id, b.product_id, buyer, CASE WHEN s.warehouse IS NULL THEN 'out_of_stock' ELSE 'sold' END AS outcome,
       s.warehouse
FROM buyers b
LEFT JOIN shelves s ON s.product_id = b.product_id AND unit > last_unit - s.quantity AND unit <= last_unit
