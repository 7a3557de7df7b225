-- The collections of each record in "subfields".
WITH marks AS (SELECT * FROM subfields WHERE tag = '209A' AND code IN ('a', 'g')), hits AS (
    SELECT record, idn, 'böm' AS collection, true AS for_copies FROM marks
    WHERE nfc LIKE 'Bö M%' OR nfc LIKE 'Boe M%'
    UNION ALL
    SELECT record, idn, 'böink', true FROM marks WHERE nfc LIKE 'Bö Ink%'
    UNION ALL
    SELECT record, idn, 'ii', true FROM marks
    WHERE code = 'a' AND regexp_matches(nfc, '^II[[:space:]0-9]')
    UNION ALL
    SELECT record, idn, 'iii', code = 'a' AND EXISTS (
        SELECT 1 FROM subfields x
        WHERE x.record = marks.record AND x.pos = marks.pos AND x.code = 'x' AND x.value = '00'
    ) FROM marks WHERE nfc LIKE 'III%'
    UNION ALL
    SELECT record, idn, 'iv', code = 'a' FROM marks WHERE nfc LIKE 'IV%'
    UNION ALL
    SELECT record, idn, 'schreibmeister', true FROM subfields
    WHERE tag = '044P' AND code = '9' AND value = '041799844'
)
SELECT record, idn, collection, true AS for_titles, bool_or(for_copies) AS for_copies
FROM hits GROUP BY record, idn, collection
