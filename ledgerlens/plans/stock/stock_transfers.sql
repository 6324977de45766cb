WITH counts AS (
    SELECT * FROM stock_ops WHERE op = 'SET' AND warehouse IS NOT NULL AND quantity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, warehouse ORDER BY requested_at DESC, op_id DESC) = 1
),
transfers AS (
    SELECT DISTINCT * FROM stock_ops
    WHERE op = 'TRANSFER' AND warehouse IS NOT NULL AND to_warehouse IS NOT NULL AND quantity IS NOT NULL
),
entries AS (
    SELECT product_id, warehouse, requested_at, op_id, quantity FROM counts
    UNION ALL SELECT product_id, warehouse, requested_at, op_id, -quantity FROM transfers
    UNION ALL SELECT product_id, to_warehouse, requested_at, op_id, quantity FROM transfers
)
SELECT product_id, warehouse,
       (sum(e.quantity) FILTER (c.op_id IS NULL OR (e.requested_at, e.op_id) >= (c.requested_at, c.op_id)))::BIGINT
           AS quantity
FROM entries e LEFT JOIN counts c USING (product_id, warehouse)
GROUP BY product_id, warehouse
