-- uses: merge_dump_into_store
SELECT idn, list_rows, coalesce(outcome, 'unknown') AS outcome, tit_a
FROM (SELECT idn, count(*) AS list_rows FROM project_list WHERE idn <> '' GROUP BY idn)
LEFT JOIN merge_dump_into_store USING (idn)
