WITH touches AS (
    SELECT *, old_id AS row_id FROM roster_audit WHERE old_id IS NOT NULL
    UNION
    SELECT *, new_id FROM roster_audit WHERE new_id IS NOT NULL
)
SELECT audit_id, entity, row_id, new_group_id AS group_id, new_name AS name, new_c_val AS c_val,
       operation_timestamp AS valid_from,
       lead(operation_timestamp) OVER (PARTITION BY entity, row_id ORDER BY operation_timestamp, audit_id) AS valid_to
FROM touches
QUALIFY new_id = row_id
