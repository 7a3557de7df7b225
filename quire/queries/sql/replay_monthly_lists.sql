-- uses: list_rows, dates
WITH copies AS (
    SELECT collection, nullif(akz, '') AS akz, nullif(idn, '') AS idn, snapshot_date,
        max(nullif(signatur_a, '')) AS signatur_a
    FROM extract_rows GROUP BY ALL
), entries AS (
    SELECT collection, row_no, akz, idn, signatur, whitelist, angle, NULL::DATE AS added_on FROM list_rows
    UNION ALL BY NAME
    SELECT collection, akz, idn, min(snapshot_date) AS added_on
    FROM copies c ANTI JOIN list_rows l ON l.collection = c.collection
        AND l.akz IS NOT DISTINCT FROM c.akz AND l.idn IS NOT DISTINCT FROM c.idn
    GROUP BY ALL
), merges AS (
    SELECT e.*, d.month, c.signatur_a,
        angle IS DISTINCT FROM 0 AND (c.collection IS NOT NULL OR whitelist IS NOT NULL) AS digi,
        digi <> lag(digi) OVER (PARTITION BY e.collection, row_no, e.akz, e.idn ORDER BY d.month)
            AS changed
    FROM entries e
    JOIN dates d ON d.collection = e.collection AND coalesce(d.snapshot_date >= added_on, true)
    LEFT JOIN copies c ON c.collection = e.collection AND c.snapshot_date = d.snapshot_date
        AND c.akz IS NOT DISTINCT FROM e.akz AND c.idn IS NOT DISTINCT FROM e.idn
)
SELECT collection, row_no, akz, idn, coalesce(signatur, arg_min(signatur_a, month)) AS signatur,
    last(signatur_a ORDER BY month) AS signatur_a, last(digi ORDER BY month) AS digi, added_on,
    count(*) FILTER (changed) AS digi_changes
FROM merges GROUP BY collection, row_no, akz, idn, signatur, added_on
