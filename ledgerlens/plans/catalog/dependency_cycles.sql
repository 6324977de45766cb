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
ways (pair_id, child_table, parent_table, path) USING KEY (pair_id, child_table, parent_table) AS (
    SELECT *, [child_table, parent_table] AS path FROM edges
    UNION ALL
    SELECT w.pair_id, w.child_table, e.parent_table, min(list_append(w.path, e.parent_table))
    FROM ways w JOIN edges e ON w.pair_id = e.pair_id AND w.parent_table = e.child_table
    ANTI JOIN recurring.ways known
        ON known.pair_id = w.pair_id AND known.child_table = w.child_table AND known.parent_table = e.parent_table
    GROUP BY ALL
)
SELECT pair_id, count(*) AS tables_on_cycles, (len(min(path)) - 1)::int AS cycle_length,
       'Circular dependency detected: ' || array_to_string(min(path), ' -> ') AS details
FROM ways WHERE child_table = parent_table GROUP BY pair_id
