WITH one_sided AS (
    SELECT * FROM schema_objects
    WHERE side IN ('DEV', 'PROD') AND object_type IN ('TABLE', 'INDEX', 'PACKAGE', 'PROCEDURE', 'FUNCTION')
      AND NOT (object_type = 'INDEX' AND object_name LIKE 'SYS_%')
    QUALIFY count(*) OVER (PARTITION BY pair_id, object_type, object_name) = 1
),
missing AS (SELECT * FROM one_sided WHERE side = 'DEV' AND object_type = 'TABLE'),
table_cols AS (
    SELECT pair_id, object_name, unnest(table_columns, recursive := true),
           generate_subscripts(table_columns, 1) AS ordinal
    FROM missing
),
constraints AS (
    SELECT pair_id, object_name, schema_owner, ordinal, c.*,
           array_to_string(list_transform(c.column_names, lambda n: concat('"', n, '"')), ', ') AS names
    FROM (
        SELECT *, unnest(table_constraints) AS c, generate_subscripts(table_constraints, 1) AS ordinal
        FROM schema_objects WHERE side = 'DEV' AND object_type = 'TABLE'
    )
),
targets AS (
    SELECT * FROM constraints
    QUALIFY row_number() OVER (PARTITION BY pair_id, constraint_name ORDER BY object_name, ordinal) = 1
),
entries AS (
    SELECT pair_id, object_name, 1 AS section, ordinal, concat(
        '"', column_name, '" ', data_type,
        CASE WHEN data_type IN ('VARCHAR2', 'CHAR', 'NVARCHAR2', 'NCHAR') THEN concat('(', data_length, ')')
             WHEN data_type = 'NUMBER' AND data_scale > 0 THEN '(' || data_precision || ',' || data_scale || ')'
             WHEN data_type = 'NUMBER' THEN '(' || data_precision || ')' END,
        CASE WHEN nullable = 'N' THEN ' NOT NULL' END) AS entry
    FROM table_cols
    UNION ALL
    SELECT pair_id, object_name, 2, ordinal, concat(
        CASE WHEN constraint_name LIKE 'SYS_%' THEN '' ELSE concat('CONSTRAINT "', constraint_name, '" ') END,
        'PRIMARY KEY (', names, ')')
    FROM constraints WHERE constraint_type = 'P'
    UNION ALL
    SELECT f.pair_id, f.object_name, 3, f.ordinal, concat(
        'CONSTRAINT "', f.constraint_name, '" FOREIGN KEY (', f.names,
        ') REFERENCES "', t.object_name, '" (', t.names, ')')
    FROM constraints f
    LEFT JOIN targets t
        ON t.pair_id = f.pair_id AND t.constraint_name = f.r_constraint_name AND f.r_owner = f.schema_owner
    WHERE f.constraint_type = 'R'
)
SELECT pair_id, object_name AS table_name, concat(
    'CREATE TABLE "', object_name, '" (', chr(10),
    string_agg('  ' || entry, ',' || chr(10) ORDER BY section, ordinal), chr(10), ');') AS ddl
FROM missing LEFT JOIN entries USING (pair_id, object_name)
GROUP BY pair_id, object_name
