WITH counts AS (
    SELECT * FROM stock_ops WHERE op = 'SET' AND warehouse IS NOT NULL AND quantity IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, warehouse ORDER BY requested_at DESC, op_id DESC) = 1
),
stock AS (SELECT product_id, sum(greatest(quantity, 0))::BIGINT AS units FROM counts GROUP BY product_id),
demand AS (SELECT product_id, count(DISTINCT op_id) AS requests FROM stock_ops WHERE op = 'BUY' GROUP BY product_id)
SELECT product_id, coalesce(units, 0) AS opening, least(opening, requests) AS sold, requests - sold AS refused,
       opening - sold AS remaining
FROM demand LEFT JOIN stock USING (product_id)
