-- uses: stored_subfields
WITH cells AS (
    SELECT idn, pos, tag || code AS path, value FROM stored_subfields WHERE value <> ''
), works AS (
    SELECT DISTINCT idn FROM cells
    WHERE path = '017Aa' AND value = 'ya' OR path = '070Ac' AND regexp_matches(value, '^[Aa]ngeb')
)
SELECT w.idn, t.value AS titel, y.value AS jahr, s.value AS signatur, one.value AS qd_titel,
    other.value AS qd_idn, rank() OVER (ORDER BY y.value NULLS LAST) AS position
FROM works w
LEFT JOIN cells t ON t.idn = w.idn AND t.path = '021Aa'
LEFT JOIN cells y ON y.idn = w.idn AND y.path = '011@a'
LEFT JOIN cells s ON s.idn = w.idn AND s.path = '209Aa'
LEFT JOIN (SELECT DISTINCT idn, pos FROM stored_subfields WHERE tag = '036H') f ON f.idn = w.idn
LEFT JOIN cells one ON one.idn = f.idn AND one.pos = f.pos AND one.path = '036H8'
LEFT JOIN cells other ON other.idn = f.idn AND other.pos = f.pos AND other.path = '036H9'
