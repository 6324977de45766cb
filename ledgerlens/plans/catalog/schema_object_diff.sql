WITH one_sided AS (
    SELECT * FROM schema_objects
    WHERE side IN ('DEV', 'PROD') AND object_type IN ('TABLE', 'INDEX', 'PACKAGE', 'PROCEDURE', 'FUNCTION')
      AND NOT (object_type = 'INDEX' AND object_name LIKE 'SYS_%')
    QUALIFY count(*) OVER (PARTITION BY pair_id, object_type, object_name) = 1
)
SELECT pair_id, object_type, object_name, CASE side WHEN 'DEV' THEN 'MISSING' ELSE 'EXTRA_IN_PROD' END AS status,
       object_type[1] || lower(object_type[2:])
           || CASE side WHEN 'DEV' THEN ' missing in PROD schema' ELSE ' exists in PROD but not in DEV' END AS details
FROM one_sided
