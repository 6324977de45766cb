WITH RECURSIVE commands AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY requested_at, op_id) AS step
    FROM (SELECT DISTINCT * FROM stock_ops)
    WHERE op = 'BUY'
       OR warehouse IS NOT NULL AND quantity IS NOT NULL AND (op = 'SET' OR op = 'TRANSFER' AND to_warehouse IS NOT NULL)
),
shelves AS (
    SELECT product_id, warehouse AS shelf FROM commands WHERE op <> 'BUY'
    UNION
    SELECT product_id, to_warehouse FROM commands WHERE op = 'TRANSFER'
),
ledger AS (
    SELECT product_id, shelf, 0::bigint AS step, NULL::date AS stock_date, 0::bigint AS opening, 0::bigint AS closing,
           false AS sells, false AS is_touched
    FROM shelves
    UNION ALL
    SELECT product_id, shelf, step, requested_at::date, balance,
           CASE op WHEN 'SET' THEN if(shelf = warehouse, quantity, balance)
                   WHEN 'TRANSFER' THEN balance - if(shelf = warehouse, quantity, 0) + if(shelf = to_warehouse, quantity, 0)
                   ELSE balance - sells::int END,
           sells,
           CASE op WHEN 'SET' THEN shelf = warehouse WHEN 'TRANSFER' THEN shelf IN (warehouse, to_warehouse) ELSE sells END
    FROM (
        SELECT c.*, shelf, closing AS balance,
               op = 'BUY' AND shelf IS NOT DISTINCT FROM min(if(closing > 0, shelf, NULL)) OVER own AS sells
        FROM ledger l JOIN commands c ON c.product_id = l.product_id AND c.step = l.step + 1
        WINDOW own AS (PARTITION BY l.product_id)
    )
)
SELECT product_id, shelf AS warehouse, stock_date, arg_min(opening, step) AS opening, arg_max(closing, step) AS closing,
       count(*) FILTER (sells) AS units_sold
FROM ledger
WHERE is_touched
GROUP BY ALL
