WITH touches AS (
    SELECT *, old_id AS row_id FROM roster_audit WHERE old_id IS NOT NULL
    UNION
    SELECT *, new_id FROM roster_audit WHERE new_id IS NOT NULL
),
steps AS (
    SELECT entity, row_id, audit_id, lead(audit_id) OVER history AS next_audit_id,
           CASE WHEN new_id = row_id THEN (new_group_id, new_name, new_c_val) END AS left_as,
           lead(CASE WHEN old_id = row_id THEN (old_group_id, old_name, old_c_val) END) OVER history AS found_as
    FROM touches
    WINDOW history AS (PARTITION BY entity, row_id ORDER BY operation_timestamp, audit_id)
),
present AS (SELECT entity, row_id, (group_id, name, c_val) AS stored_as FROM roster_rows)
SELECT entity, row_id, audit_id, next_audit_id
FROM steps LEFT JOIN present USING (entity, row_id)
WHERE left_as IS DISTINCT FROM CASE WHEN next_audit_id IS NULL THEN stored_as ELSE found_as END
