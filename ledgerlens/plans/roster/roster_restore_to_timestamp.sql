WITH touches AS (
    SELECT *, old_id AS row_id FROM roster_audit WHERE old_id IS NOT NULL
    UNION
    SELECT *, new_id FROM roster_audit WHERE new_id IS NOT NULL
),
oldest_undone AS (
    SELECT * FROM touches WHERE operation_timestamp > TIMESTAMP '2025-06-15 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY entity, row_id ORDER BY operation_timestamp, audit_id) = 1
),
restored AS (
    SELECT entity, row_id, group_id, name, c_val FROM roster_rows ANTI JOIN oldest_undone USING (entity, row_id)
    UNION ALL
    SELECT entity, row_id, old_group_id, old_name, old_c_val FROM oldest_undone WHERE old_id = row_id
)
SELECT * FROM restored
