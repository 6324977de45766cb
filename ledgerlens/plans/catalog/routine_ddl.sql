WITH one_sided AS (
    SELECT * FROM schema_objects
    WHERE side IN ('DEV', 'PROD') AND object_type IN ('TABLE', 'INDEX', 'PACKAGE', 'PROCEDURE', 'FUNCTION')
      AND NOT (object_type = 'INDEX' AND object_name LIKE 'SYS_%')
    QUALIFY count(*) OVER (PARTITION BY pair_id, object_type, object_name) = 1
)
SELECT pair_id, object_type, object_name, coalesce(
    replace(replace(source_ddl, '"' || upper(schema_owner) || '".', ''), 'EDITIONABLE ', ''),
    '-- Error getting DDL for ' || object_type || ' "' || object_name || '"') AS ddl
FROM one_sided
WHERE side = 'DEV' AND object_type IN ('PACKAGE', 'PROCEDURE', 'FUNCTION')
