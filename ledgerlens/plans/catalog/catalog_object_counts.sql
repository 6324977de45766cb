SELECT pair_id, side, upper(schema_owner) AS schema_owner, object_type, count(*) AS object_count,
       count(*) FILTER (object_name LIKE 'SYS_%') AS system_count,
       coalesce(sum(len(table_columns)), 0)::BIGINT AS column_count,
       coalesce(sum(len(table_constraints)), 0)::BIGINT AS constraint_count
FROM schema_objects
GROUP BY ALL
