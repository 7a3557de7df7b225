-- uses: subfields=stored_subfields, routes, links
WITH cells AS (SELECT idn, pos, tag || code AS path, nfc FROM subfields WHERE value <> ''), homes AS (
    SELECT idn, collection FROM routes WHERE collection IN ('böm', 'böink', 'schreibmeister')
    UNION
    SELECT idn, lower(trim(regexp_extract(nfc, '^(II |III|IV)'))) AS collection FROM cells
    WHERE path = '209Aa' AND collection <> ''
), paired AS (
    SELECT f.idn, f.tag, one.nfc AS one, other.nfc AS other
    FROM (SELECT DISTINCT idn, pos, tag FROM subfields) f
    LEFT JOIN cells one ON one.idn = f.idn AND one.pos = f.pos AND one.path IN ('021Aa', '021Bl')
    LEFT JOIN cells other ON other.idn = f.idn AND other.pos = f.pos AND other.path IN ('021Ad', '021Ba')
)
SELECT collection, h.idn, b.nfc AS bbg, t.one AS tit_a, t.other AS tit_d, y.nfc AS tit_y,
    v.one AS stuecktitel_l, v.other AS stuecktitel_a, p.nfc AS f4243, r.nfc AS f4256
FROM homes h
LEFT JOIN cells b ON b.idn = h.idn AND b.path = '002@0'
LEFT JOIN paired t ON t.idn = h.idn AND t.tag = '021A'
LEFT JOIN cells y ON y.idn = h.idn AND y.path = '021AY'
LEFT JOIN paired v ON v.idn = h.idn AND v.tag = '021B'
LEFT JOIN cells p ON p.idn = h.idn AND p.path = '039D9'
LEFT JOIN cells r ON r.idn = h.idn AND r.path = '039I9'
WHERE h.idn IN (SELECT idn FROM links WHERE tag IN ('039D', '039I'))
