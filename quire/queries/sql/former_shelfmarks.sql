-- uses: stored_subfields
WITH fields AS (
    SELECT idn, pos, tag, occurrence AS exemplar,
        arg_min(nfc, sub_pos) FILTER (code = 'a' AND value <> '') AS a,
        bool_or(code = 'x' AND regexp_full_match(value, '0[1-8]')) AS is_former,
        bool_or(code = 'x' AND value = '00') AS is_current
    FROM stored_subfields GROUP BY idn, pos, tag, occurrence
), marks AS (
    SELECT f.*, i.a AS einrichtung
    FROM (FROM fields WHERE tag = '209A' AND a IS NOT NULL) f
    ASOF LEFT JOIN (FROM fields WHERE tag = '101@') i ON f.idn = i.idn AND f.pos > i.pos
)
SELECT idn, pos::INT AS pos, einrichtung, exemplar, a AS former_shelfmark, (
    SELECT arg_min(c.a, c.pos) FROM marks c
    WHERE c.is_current AND c.idn = marks.idn AND c.einrichtung IS NOT DISTINCT FROM marks.einrichtung
        AND c.exemplar IS NOT DISTINCT FROM marks.exemplar
) AS current_shelfmark
FROM marks WHERE is_former
