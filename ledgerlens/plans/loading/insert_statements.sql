SELECT row_id,
       'INSERT INTO STUDENTS (id, group_id, name) VALUES (' || row_id || ', ' || coalesce(group_id::TEXT, 'NULL')
           || ', ' || coalesce('''' || replace(name, '''', '''''') || '''', 'NULL') || ');' AS insert_sql
FROM roster_rows
WHERE entity = 'STUDENT'
