-- uses: extract_and_reconcile, list_rows, candidates
WITH first_copies AS (
    SELECT collection, nullif(akz, '') AS akz, idn,
        CASE WHEN collection <> 'schreibmeister' THEN reasons[list_position(passed, false)]
            WHEN NOT has_title THEN 'no_title'
            WHEN jahr IS NULL OR jahr > 1830 THEN 'year'
            WHEN blocked THEN 'blocklist'
            ELSE 'composite'
        END AS reason
    FROM candidates
    QUALIFY 1 = row_number() OVER (
        PARTITION BY collection, nullif(candidates.akz, ''), idn
        ORDER BY record_line, einrichtung NULLS FIRST, exemplar NULLS FIRST
    )
)
SELECT l.row_no, l.collection, l.akz, l.idn, l.signatur,
    CASE WHEN angle = 0 THEN 'opening_angle'
        WHEN coalesce(l.collection, '') NOT IN ('böm', 'böink', 'ii', 'iii', 'iv', 'schreibmeister')
            THEN 'no_rules'
        WHEN NOT EXISTS (FROM first_copies t WHERE t.collection = l.collection AND t.idn = l.idn)
            THEN 'idn_not_found'
        WHEN c.idn IS NULL THEN 'akz_not_found'
        ELSE c.reason
    END AS reason
FROM list_rows l LEFT JOIN first_copies c
    ON l.collection = c.collection AND l.idn = c.idn AND l.akz IS NOT DISTINCT FROM c.akz
WHERE l.digi AND l.row_no IN (SELECT row_no FROM extract_and_reconcile WHERE NOT digi)
