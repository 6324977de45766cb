WITH writes AS (
    SELECT seq, row_id, name, EXISTS (
        SELECT 1 FROM roster_rows g
        WHERE g.entity = 'GROUP' AND g.name = c.name AND g.row_id IS DISTINCT FROM c.row_id) AS in_table
    FROM roster_changes c
    WHERE entity = 'GROUP' AND op IN ('INSERT', 'UPDATE')
),
firsts AS (SELECT * FROM writes WHERE NOT in_table QUALIFY row_number() OVER (PARTITION BY name ORDER BY seq) = 1)
SELECT w.seq, w.row_id, w.name,
       CASE WHEN w.in_table THEN 'table'
            WHEN w.name IS NULL OR w.seq = f.seq OR w.row_id = f.row_id THEN NULL
            ELSE 'batch' END AS clash,
       CASE WHEN clash IS NOT NULL THEN -20005 END AS error_code
FROM writes w LEFT JOIN firsts f ON w.name = f.name
