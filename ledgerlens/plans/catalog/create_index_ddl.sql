WITH one_sided AS (
    SELECT * FROM schema_objects
    WHERE side IN ('DEV', 'PROD') AND object_type IN ('TABLE', 'INDEX', 'PACKAGE', 'PROCEDURE', 'FUNCTION')
      AND NOT (object_type = 'INDEX' AND object_name LIKE 'SYS_%')
    QUALIFY count(*) OVER (PARTITION BY pair_id, object_type, object_name) = 1
)
SELECT pair_id, object_name AS index_name, concat(
    'CREATE ', CASE WHEN uniqueness = 'UNIQUE' THEN 'UNIQUE ' END, 'INDEX "', object_name, '" ON "', index_table, '" (',
    array_to_string(list_transform(index_columns, lambda n: concat('"', n, '"')), ', '), ');') AS ddl
FROM one_sided
WHERE side = 'DEV' AND object_type = 'INDEX'
