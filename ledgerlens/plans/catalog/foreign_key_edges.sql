WITH constraints AS (
    SELECT pair_id, object_name, schema_owner, unnest(table_constraints) AS c
    FROM schema_objects WHERE side = 'DEV' AND object_type = 'TABLE'
),
edges AS (
    SELECT DISTINCT pair_id, f.object_name AS child_table, t.object_name AS parent_table
    FROM constraints f JOIN constraints t USING (pair_id)
    WHERE f.c.constraint_type = 'R' AND f.c.r_owner = f.schema_owner
      AND f.c.r_constraint_name = t.c.constraint_name AND f.object_name <> t.object_name
)
SELECT * FROM edges
