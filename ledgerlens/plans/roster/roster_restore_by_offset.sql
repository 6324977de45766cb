WITH touches AS (
    SELECT *, old_id AS row_id FROM roster_audit WHERE old_id IS NOT NULL
    UNION
    SELECT *, new_id FROM roster_audit WHERE new_id IS NOT NULL
),
target AS (SELECT max(operation_timestamp) - INTERVAL 2 MINUTE FROM roster_audit),
oldest_undone AS (
    SELECT * FROM touches WHERE operation_timestamp > (SELECT * FROM target)
    QUALIFY row_number() OVER (PARTITION BY entity, row_id ORDER BY operation_timestamp, audit_id) = 1
),
restored AS (
    SELECT entity, row_id, group_id, name, c_val FROM roster_rows ANTI JOIN oldest_undone USING (entity, row_id)
    UNION ALL
    SELECT entity, row_id, old_group_id, old_name, old_c_val FROM oldest_undone WHERE old_id = row_id
)
SELECT entity, row_id,
       CASE WHEN t.row_id IS NULL THEN 'removed' WHEN n.row_id IS NULL THEN 'reinserted' ELSE 'reverted' END AS effect,
       t.group_id, t.name, t.c_val
FROM restored t FULL JOIN roster_rows n USING (entity, row_id)
WHERE (t.row_id, t.group_id, t.name, t.c_val) IS DISTINCT FROM (n.row_id, n.group_id, n.name, n.c_val)
