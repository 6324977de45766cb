WITH transfers AS (
    SELECT DISTINCT * FROM stock_ops
    WHERE op = 'TRANSFER' AND warehouse IS NOT NULL AND to_warehouse IS NOT NULL AND quantity IS NOT NULL
)
SELECT op_id, product_id, warehouse AS from_warehouse, to_warehouse, quantity, requested_at FROM transfers
