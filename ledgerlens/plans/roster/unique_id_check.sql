WITH checked AS (
    SELECT seq, c.entity, c.row_id,
           CASE WHEN r.row_id IS NOT NULL THEN 'table'
                WHEN seq > min(seq) OVER (PARTITION BY c.entity, c.row_id) THEN 'batch' END AS clash
    FROM roster_changes c LEFT JOIN roster_rows r ON r.entity = c.entity AND r.row_id = c.row_id
    WHERE op = 'INSERT' AND c.row_id IS NOT NULL
)
SELECT *, CASE WHEN clash IS NOT NULL THEN -20004 END AS error_code FROM checked
