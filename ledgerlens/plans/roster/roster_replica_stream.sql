WITH touches AS (
    SELECT *, old_id AS row_id FROM roster_audit WHERE old_id IS NOT NULL
    UNION
    SELECT *, new_id FROM roster_audit WHERE new_id IS NOT NULL
)
SELECT entity, row_id, new_id IS DISTINCT FROM row_id AS deleted,
       CASE WHEN NOT deleted THEN new_group_id END AS group_id,
       CASE WHEN NOT deleted THEN new_name END AS name,
       CASE WHEN NOT deleted THEN new_c_val END AS c_val,
       audit_id AS last_audit_id, count(*) OVER (PARTITION BY entity, row_id) AS change_count
FROM touches
QUALIFY row_number() OVER (PARTITION BY entity, row_id ORDER BY operation_timestamp DESC, audit_id DESC) = 1
