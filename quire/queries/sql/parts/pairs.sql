-- uses: list_rows
-- The full outer match of the list with "copies"; the extract side is the struct e.
WITH cleaned AS (
    SELECT jahr, nullif(COLUMNS(* EXCLUDE (jahr))::VARCHAR, '') FROM copies
), packed AS (SELECT collection, akz, idn, cleaned AS e FROM cleaned)
SELECT l.* REPLACE (
        coalesce(l.collection, p.collection) AS collection,
        coalesce(l.akz, p.akz) AS akz,
        coalesce(l.idn, p.idn) AS idn
    ), e,
    MAP {
        'böm': 'Bö M', 'böink': 'Bö Ink', 'ii': 'II', 'iii': 'III', 'iv': 'IV',
        'schreibmeister': 'Schreibmeister'
    }[coalesce(l.collection, p.collection)] AS label,
    angle IS DISTINCT FROM 0 AND (e IS NOT NULL OR whitelist IS NOT NULL) AS new_digi,
    CASE WHEN hours > 0 THEN 'x' ELSE restaurierung END AS new_mark
FROM list_rows l FULL JOIN packed p ON l.collection IS NOT DISTINCT FROM p.collection
    AND l.akz IS NOT DISTINCT FROM p.akz AND l.idn IS NOT DISTINCT FROM p.idn
