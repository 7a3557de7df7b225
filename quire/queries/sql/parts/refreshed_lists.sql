-- The rows of "matches" as merged lists, with the year.
WITH merged AS (
    SELECT row_no, collection, label AS gruppe, new_digi AS digi,
        concat(
            '=HYPERLINK("https://portal.example.org/opac.htm?method=simpleSearch&cqlMode=true&query=idn%3D',
            idn, '", "Portal")'
        ) AS portal_link,
        akz, idn, coalesce(signatur, e.signatur_a) AS signatur, e.bbg AS bbg,
        e.signatur_g AS signatur_g, e.signatur_a AS signatur_a, titel, stuecktitel, e.wert AS wert,
        e.jahr AS jahr, whitelist, height_cm, thickness_cm, damage, binding_type, binding_type_note,
        opening_angle, opening_angle_note, supervised, supervised_note, test_phase, test_phase_note,
        restoration_hours, new_mark AS restaurierung, remark
    FROM matches
)
SELECT *, rank() OVER (
    PARTITION BY collection
    ORDER BY shelf_key(signatur) NULLS FIRST, idn NULLS FIRST, akz NULLS FIRST, row_no NULLS FIRST
) AS position
FROM merged
