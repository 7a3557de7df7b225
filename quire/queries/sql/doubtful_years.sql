-- uses: candidates, build_titles
WITH dated AS (
    SELECT c.*, t.jahr AS jahr_text, if(c.collection = 'iv', 1785, 1830) AS cut_off,
        CASE WHEN c.jahr IS NOT NULL THEN translate(t.jahr, 'Xx[]', '99')::INT END AS latest_year
    FROM candidates c JOIN build_titles t USING (collection, idn)
    WHERE CASE c.collection
        WHEN 'iv' THEN list_bool_and(passed[:6] || passed[8:])
        WHEN 'schreibmeister' THEN NOT blocked AND c.f4105_9 IS NULL
    END
)
SELECT record_line, collection, idn, einrichtung, exemplar, nullif(akz, '') AS akz,
    nullif(signatur_a, '') AS signatur_a, nullif(titel, '') AS titel, jahr_text, jahr, latest_year,
    CASE
        WHEN jahr_text IS NULL THEN 'missing'
        WHEN jahr IS NULL THEN 'unreadable'
        WHEN jahr <= cut_off AND latest_year > cut_off THEN 'straddles'
    END AS doubt,
    coalesce(jahr <= cut_off, false) AS in_extract
FROM dated WHERE doubt IS NOT NULL
