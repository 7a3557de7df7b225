SELECT * REPLACE (CASE WHEN collection IN ('iv', 'schreibmeister') THEN jahr END AS jahr)
FROM (SELECT row_no, collection, nullif(COLUMNS(* EXCLUDE (row_no, collection)), '') FROM title_rows)
