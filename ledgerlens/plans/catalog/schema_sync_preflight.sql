WITH RECURSIVE dev AS (SELECT * FROM schema_objects WHERE side = 'DEV'),
prod AS (SELECT * FROM schema_objects WHERE side = 'PROD'),
created AS (
    SELECT * FROM dev ANTI JOIN prod USING (pair_id, object_type, object_name)
    WHERE NOT (object_type = 'INDEX' AND object_name LIKE 'SYS_%')
),
constraints AS (
    SELECT pair_id, side, object_type, object_name, schema_owner, unnest(table_constraints) AS c,
           generate_subscripts(table_constraints, 1) AS place
    FROM schema_objects WHERE object_type = 'TABLE'
),
created_constraints AS (SELECT * FROM constraints SEMI JOIN created USING (pair_id, side, object_type, object_name)),
targets AS (
    SELECT pair_id, c.constraint_name AS target, object_name AS parent, c AS key
    FROM constraints WHERE side = 'DEV'
    QUALIFY row_number() OVER (PARTITION BY pair_id, target ORDER BY object_name, place) = 1
),
foreign_keys AS (
    SELECT f.pair_id, object_type, object_name, parent, key
    FROM created_constraints f
    LEFT JOIN targets t ON f.pair_id = t.pair_id AND if(c.r_owner = schema_owner, c.r_constraint_name, NULL) = target
    WHERE c.constraint_type = 'R'
),
indexed AS (
    SELECT pair_id, index_table, index_columns FROM prod WHERE object_type = 'INDEX'
    UNION
    SELECT pair_id, object_name, c.column_names FROM created_constraints WHERE c.constraint_type = 'P'
),
at_fault AS (
    SELECT pair_id, object_type, object_name, 'unresolved_reference' AS reason FROM foreign_keys WHERE parent IS NULL
    UNION
    SELECT f.pair_id, f.object_type, f.object_name, 'absent_parent_key'
    FROM foreign_keys f LEFT JOIN prod p ON (p.pair_id, p.object_type, p.object_name) = (f.pair_id, 'TABLE', parent)
    WHERE parent IS NOT NULL AND if(p.pair_id IS NULL, key.constraint_type IS DISTINCT FROM 'P', NOT EXISTS (
        SELECT * FROM constraints k
        WHERE k.pair_id = f.pair_id AND k.side = 'PROD' AND k.object_name = parent AND c.constraint_type IN ('P', 'U')
          AND c.column_names = key.column_names AND list_count(c.column_names) = len(c.column_names)
    ))
    UNION
    SELECT pair_id, object_type, object_name, 'already_indexed'
    FROM created SEMI JOIN indexed USING (pair_id, index_table, index_columns)
    WHERE object_type = 'INDEX' AND list_count(index_columns) = len(index_columns)
    UNION
    SELECT pair_id, object_type, object_name, 'unusable_source'
    FROM created
    WHERE object_type IN ('PACKAGE', 'PROCEDURE', 'FUNCTION') AND coalesce(contains(source_ddl, 'NONEDITIONABLE'), true)
),
needs AS (
    SELECT pair_id, object_type, object_name, parent FROM foreign_keys WHERE parent <> object_name
    UNION
    SELECT pair_id, object_type, object_name, index_table FROM created WHERE object_type = 'INDEX'
),
failing AS (
    SELECT * FROM at_fault
    UNION
    SELECT n.pair_id, n.object_type, n.object_name, 'blocked'
    FROM failing f JOIN needs n ON n.pair_id = f.pair_id AND n.parent = f.object_name
    WHERE f.object_type = 'TABLE'
)
SELECT * FROM failing
