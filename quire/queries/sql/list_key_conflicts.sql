-- uses: latest
SELECT collection, nullif(akz, '') AS akz, idn, count(row_no) AS list_count,
    count(*) - count(row_no) AS extract_count,
    coalesce(nullif(list_count * extract_count, 0), count(*)) AS merged_count
FROM (
    SELECT collection, akz, idn, row_no FROM project_list
    UNION ALL SELECT collection, akz, idn, NULL FROM latest
)
WHERE idn <> '' GROUP BY 1, 2, 3 HAVING list_count > 1 OR extract_count > 1
