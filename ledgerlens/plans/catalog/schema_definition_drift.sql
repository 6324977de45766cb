WITH shared AS (
    SELECT pair_id, object_type, object_name, dev, prod
    FROM schema_objects dev JOIN schema_objects prod USING (pair_id, object_type, object_name)
    WHERE dev.side = 'DEV' AND prod.side = 'PROD'
),
tables AS (SELECT * FROM schema_objects WHERE object_type = 'TABLE' AND side IN ('DEV', 'PROD')),
table_cols AS (SELECT pair_id, side, object_type, object_name, unnest(table_columns, recursive := true) FROM tables),
constraints AS (
    SELECT pair_id, side, object_type, object_name, schema_owner, unnest(table_constraints) AS c,
           generate_subscripts(table_constraints, 1) AS ordinal
    FROM tables
),
targets AS (
    SELECT * FROM constraints
    QUALIFY row_number() OVER (PARTITION BY pair_id, side, c.constraint_name ORDER BY object_name, ordinal) = 1
),
table_aspects AS (
    SELECT pair_id, object_type, object_name, 'extra_columns' AS aspect
    FROM table_cols GROUP BY pair_id, object_type, object_name, column_name HAVING min(side) = 'PROD'
    UNION
    SELECT pair_id, object_type, object_name, 'precision'
    FROM table_cols d JOIN table_cols p USING (pair_id, object_type, object_name)
    WHERE d.side < p.side AND d.column_name IS NOT DISTINCT FROM p.column_name
      AND d.data_type IS NOT DISTINCT FROM p.data_type
      AND (d.data_precision IS DISTINCT FROM p.data_precision OR d.data_scale IS DISTINCT FROM p.data_scale)
    UNION
    SELECT k.pair_id, k.object_type, k.object_name, 'keys'
    FROM constraints k LEFT JOIN targets t
      ON t.pair_id = k.pair_id AND t.side = k.side AND t.c.constraint_name =
         CASE WHEN k.c.constraint_type = 'R' AND k.c.r_owner = k.schema_owner THEN k.c.r_constraint_name END
    WHERE k.c.constraint_type IN ('P', 'U', 'R')
    GROUP BY k.pair_id, k.object_type, k.object_name, k.c.constraint_type, coalesce(k.c.column_names, []),
             t.object_name, coalesce(t.c.column_names, []),
             CASE WHEN k.c.constraint_type = 'R' AND t.object_name IS NULL THEN [k.c.r_owner, k.c.r_constraint_name] END
    HAVING min(k.side) = max(k.side)
)
SELECT * FROM table_aspects SEMI JOIN shared USING (pair_id, object_type, object_name)
UNION ALL
SELECT pair_id, object_type, object_name, 'index' FROM shared
WHERE object_type = 'INDEX'
  AND (dev.index_table IS DISTINCT FROM prod.index_table OR dev.uniqueness IS DISTINCT FROM prod.uniqueness
       OR coalesce(dev.index_columns, []) IS DISTINCT FROM coalesce(prod.index_columns, []))
UNION ALL
SELECT pair_id, object_type, object_name, 'source' FROM shared
WHERE object_type NOT IN ('TABLE', 'INDEX')
  AND replace(dev.source_ddl, '"' || upper(dev.schema_owner) || '".', '')
      <> replace(prod.source_ddl, '"' || upper(prod.schema_owner) || '".', '')
