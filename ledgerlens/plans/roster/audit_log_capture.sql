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
),
applied AS (
    SELECT * FROM judged
    WHERE row_id IS NOT NULL AND CASE WHEN held THEN op IN ('UPDATE', 'DELETE') ELSE op = 'INSERT' END
),
images AS (
    SELECT *, CASE WHEN op <> 'DELETE' THEN {id: row_id, group_id: group_id, name: name} END AS later,
           lag(later) OVER (PARTITION BY row_id ORDER BY seq NULLS FIRST) AS earlier
    FROM applied
)
SELECT row_number() OVER (ORDER BY seq) AS audit_id, seq, op AS operation_type, changed_at AS operation_timestamp,
       db_user, earlier.id AS old_id, earlier.group_id AS old_group_id, earlier.name AS old_name,
       later.id AS new_id, later.group_id AS new_group_id, later.name AS new_name
FROM images
WHERE seq IS NOT NULL
