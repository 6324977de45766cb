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
members AS (
    SELECT there.pair_id, there.child_table AS table_name, min(there.parent_table) AS cycle_group
    FROM reach there JOIN reach back
        ON there.pair_id = back.pair_id AND there.parent_table = back.child_table
       AND there.child_table = back.parent_table
    GROUP BY ALL
),
closing AS (
    SELECT e.*, c.cycle_group
    FROM edges e
    JOIN members c ON c.pair_id = e.pair_id AND c.table_name = e.child_table
    JOIN members p ON p.pair_id = e.pair_id AND p.table_name = e.parent_table
    WHERE c.cycle_group = p.cycle_group AND e.child_table < e.parent_table
),
kept AS (SELECT * FROM edges ANTI JOIN closing USING (pair_id, child_table, parent_table)),
chains AS (
    SELECT pair_id, object_name AS table_name, 0 AS links
    FROM schema_objects WHERE side = 'DEV' AND object_type = 'TABLE'
    UNION
    SELECT c.pair_id, e.child_table, links + 1
    FROM chains c JOIN kept e ON c.pair_id = e.pair_id AND c.table_name = e.parent_table
),
ordered AS (
    SELECT pair_id, table_name, max(links) AS depth,
           row_number() OVER (PARTITION BY pair_id ORDER BY max(links), table_name) AS sort_order
    FROM chains GROUP BY pair_id, table_name
)
SELECT * FROM ordered LEFT JOIN members USING (pair_id, table_name)
