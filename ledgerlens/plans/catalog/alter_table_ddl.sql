WITH table_cols AS (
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
)
SELECT pair_id, table_name, string_agg(concat(
        'ALTER TABLE "', table_name, CASE WHEN in_prod THEN '" MODIFY "' ELSE '" ADD "' END,
        column_name, '" ', data_type,
        CASE WHEN data_type IN ('VARCHAR2', 'CHAR', 'NVARCHAR2', 'NCHAR') THEN concat('(', data_length, ')')
             WHEN data_type = 'NUMBER' AND data_scale > 0 THEN '(' || data_precision || ',' || data_scale || ')'
             WHEN data_type = 'NUMBER' THEN '(' || data_precision || ')' END,
        CASE WHEN nullable = 'N' THEN ' NOT NULL' END, ';'), chr(10) ORDER BY ordinal) AS ddl
FROM drift
GROUP BY ALL
