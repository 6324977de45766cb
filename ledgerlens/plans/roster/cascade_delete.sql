WITH deleted AS (
    SELECT row_id FROM roster_rows WHERE entity = 'GROUP'
    INTERSECT
    SELECT row_id FROM roster_changes WHERE entity = 'GROUP' AND op = 'DELETE'
)
SELECT entity, row_id, group_id,
       CASE WHEN entity = 'GROUP' AND row_id IN (SELECT row_id FROM deleted) THEN 'deleted'
            WHEN entity = 'STUDENT' AND group_id IN (SELECT row_id FROM deleted) THEN 'cascaded'
            ELSE 'kept' END AS fate
FROM roster_rows
