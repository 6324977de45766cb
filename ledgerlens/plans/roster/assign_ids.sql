WITH bases AS (
    SELECT entity, coalesce(max(row_id), 0) AS base
    FROM (SELECT entity, row_id FROM roster_rows UNION ALL SELECT entity, row_id FROM roster_changes)
    GROUP BY entity
)
SELECT seq, entity,
       coalesce(row_id, base + row_number() OVER (PARTITION BY entity, row_id ORDER BY seq)) AS assigned_id,
       row_id IS NULL AS is_generated
FROM roster_changes JOIN bases USING (entity)
WHERE op = 'INSERT'
