WITH statements AS (
    SELECT seq, op, row_id, group_id, name, db_user, changed_at FROM roster_changes WHERE entity = 'STUDENT'
    UNION ALL
    SELECT NULL, 'INSERT', row_id, group_id, name, NULL, NULL FROM roster_rows WHERE entity = 'STUDENT'
),
judged AS (
    SELECT *, row_id IS NOT NULL AND coalesce(
        last_value(CASE op WHEN 'INSERT' THEN true WHEN 'DELETE' THEN false END IGNORE NULLS) OVER (
            PARTITION BY row_id ORDER BY seq NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        false) AS held
    FROM statements
)
SELECT seq, op, row_id,
       CASE WHEN op = 'INSERT' AND held THEN 'already_exists'
            WHEN op = 'INSERT' AND row_id IS NOT NULL THEN 'inserted'
            WHEN op = 'UPDATE' AND held THEN 'updated'
            WHEN op = 'DELETE' AND held THEN 'deleted'
            WHEN op IN ('UPDATE', 'DELETE') THEN 'not_found'
            ELSE 'error' END AS outcome
FROM judged
WHERE seq IS NOT NULL
