-- uses: build_copies
SELECT collection, idn, 'title_without_copy' AS problem, count(*) AS title_count, 0 AS copy_count
FROM title_rows ANTI JOIN build_copies USING (collection, idn) GROUP BY collection, idn
UNION ALL
SELECT collection, idn, 'copy_without_title', 0, count(*)
FROM build_copies ANTI JOIN title_rows USING (collection, idn) GROUP BY collection, idn
