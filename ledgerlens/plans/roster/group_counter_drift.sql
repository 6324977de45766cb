SELECT g.row_id AS group_id, g.name, g.c_val, count(s.row_id) AS student_count,
       coalesce(g.c_val, 0) - count(s.row_id) AS drift
FROM roster_rows g LEFT JOIN roster_rows s ON s.entity = 'STUDENT' AND s.group_id = g.row_id
WHERE g.entity = 'GROUP'
GROUP BY g.row_id, g.name, g.c_val
