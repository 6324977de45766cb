WITH one_sided AS (
    SELECT * FROM schema_objects
    WHERE side IN ('DEV', 'PROD') AND object_type IN ('TABLE', 'INDEX', 'PACKAGE', 'PROCEDURE', 'FUNCTION')
      AND NOT (object_type = 'INDEX' AND object_name LIKE 'SYS_%')
    QUALIFY count(*) OVER (PARTITION BY pair_id, object_type, object_name) = 1
),
extra AS (SELECT * FROM one_sided WHERE side = 'PROD')
SELECT e.pair_id, e.object_type, e.object_name,
       CASE WHEN e.object_type = 'TABLE' THEN 'DROP TABLE "' || e.object_name || '" CASCADE CONSTRAINTS;'
            WHEN e.object_type = 'INDEX' AND t.object_name IS NOT NULL THEN NULL
            ELSE 'DROP ' || e.object_type || ' "' || e.object_name || '";' END AS ddl
FROM extra e LEFT JOIN extra t ON t.pair_id = e.pair_id AND t.object_type = 'TABLE' AND t.object_name = e.index_table
