WITH RECURSIVE constraints AS (
    SELECT pair_id, object_name, schema_owner, unnest(table_constraints) AS c
    FROM schema_objects WHERE side = 'DEV' AND object_type = 'TABLE'
),
edges AS (
    SELECT DISTINCT pair_id, f.object_name AS child_table, t.object_name AS parent_table
    FROM constraints f JOIN constraints t USING (pair_id)
    WHERE f.c.constraint_type = 'R' AND f.c.r_owner = f.schema_owner
      AND f.c.r_constraint_name = t.c.constraint_name AND f.object_name <> t.object_name
),
reach AS (
    SELECT * FROM edges
    UNION
    SELECT r.pair_id, r.child_table, e.parent_table
    FROM reach r JOIN edges e ON r.pair_id = e.pair_id AND r.parent_table = e.child_table
),
cyclic AS (SELECT DISTINCT pair_id FROM reach WHERE child_table = parent_table),
chains AS (
    SELECT pair_id, object_name AS table_name, 0 AS links
    FROM schema_objects ANTI JOIN cyclic USING (pair_id) WHERE side = 'DEV' AND object_type = 'TABLE'
    UNION
    SELECT c.pair_id, e.child_table, links + 1
    FROM chains c JOIN edges e ON c.pair_id = e.pair_id AND c.table_name = e.parent_table
),
ordered AS (
    SELECT pair_id, table_name, max(links) AS depth,
           row_number() OVER (PARTITION BY pair_id ORDER BY max(links), table_name) AS sort_order
    FROM chains GROUP BY pair_id, table_name
),
one_sided AS (
    SELECT * FROM schema_objects
    WHERE side IN ('DEV', 'PROD') AND object_type IN ('TABLE', 'INDEX', 'PACKAGE', 'PROCEDURE', 'FUNCTION')
      AND NOT (object_type = 'INDEX' AND object_name LIKE 'SYS_%')
    QUALIFY count(*) OVER (PARTITION BY pair_id, object_type, object_name) = 1
),
table_cols AS (
    SELECT pair_id, side, object_name AS table_name, unnest(table_columns, recursive := true),
           generate_subscripts(table_columns, 1) AS ordinal
    FROM schema_objects WHERE object_type = 'TABLE'
),
prod_cols AS (
    SELECT * FROM table_cols WHERE side = 'PROD'
    QUALIFY row_number() OVER (PARTITION BY pair_id, table_name, column_name ORDER BY ordinal) = 1
),
drift AS (
    SELECT d.*, p.ordinal IS NOT NULL AS in_prod
    FROM table_cols d LEFT JOIN prod_cols p USING (pair_id, table_name, column_name)
    SEMI JOIN schema_objects o
        ON o.pair_id = d.pair_id AND o.object_name = d.table_name AND o.side = 'PROD' AND o.object_type = 'TABLE'
    WHERE d.side = 'DEV' AND (p.ordinal IS NULL OR d.data_type <> p.data_type
        OR d.data_length <> p.data_length OR d.nullable <> p.nullable)
),
differences AS (
    SELECT pair_id, object_type, object_name, CASE side WHEN 'DEV' THEN 1 ELSE 3 END AS status_no,
           list_position(['TABLE', 'INDEX', 'PACKAGE', 'PROCEDURE', 'FUNCTION'], object_type) - 1 AS type_no
    FROM one_sided
    UNION
    SELECT pair_id, 'TABLE', table_name, 2, 0 FROM drift
)
SELECT d.pair_id, object_type, object_name, ['MISSING', 'DIFFERENT', 'EXTRA_IN_PROD'][status_no] AS status,
       CASE WHEN status_no = 3 THEN 100000 + 10000 * type_no
            WHEN type_no = 0 THEN o.sort_order
            ELSE 10000 * type_no + row_number() OVER (PARTITION BY d.pair_id ORDER BY type_no, status_no, object_name)
       END AS sort_order
FROM differences d LEFT JOIN ordered o ON o.pair_id = d.pair_id AND o.table_name = d.object_name
WHERE d.pair_id NOT IN (SELECT pair_id FROM cyclic)
UNION ALL
SELECT pair_id, 'ERROR', '!!! CIRCULAR DEPENDENCY !!!', 'CRITICAL', NULL FROM cyclic
