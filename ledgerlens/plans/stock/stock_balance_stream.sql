WITH transfers AS (
    SELECT DISTINCT * FROM stock_ops
    WHERE op = 'TRANSFER' AND warehouse IS NOT NULL AND to_warehouse IS NOT NULL AND quantity IS NOT NULL
),
legs AS (
    SELECT product_id, warehouse, 0 AS arriving, quantity AS leaving FROM transfers
    UNION ALL SELECT product_id, to_warehouse, quantity, 0 FROM transfers
)
SELECT product_id, warehouse, sum(arriving)::BIGINT AS moved_in, sum(leaving)::BIGINT AS moved_out,
       moved_in - moved_out AS net_change
FROM legs
GROUP BY product_id, warehouse
