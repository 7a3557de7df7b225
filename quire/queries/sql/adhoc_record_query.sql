-- uses: stored_subfields
WITH held AS (
    SELECT DISTINCT idn FROM stored_subfields WHERE tag = '209A' AND code = 'f' AND value LIKE 'DBSM%'
), kept AS (
    SELECT * FROM stored_subfields
    WINDOW field AS (PARTITION BY idn, pos)
    QUALIFY tag <> '209A' OR count(*) FILTER (code = 'a' AND value <> '') OVER field > 0
        AND count(*) FILTER (code = 'x' AND regexp_full_match(value, '0[1-8]')) OVER field = 0
), cells AS (SELECT *, tag || code AS path FROM kept WHERE value <> ''), paired AS (
    SELECT f.idn, f.tag, one.value AS one, other.value AS other
    FROM (SELECT DISTINCT idn, pos, tag FROM kept) f
    LEFT JOIN cells one ON one.idn = f.idn AND one.pos = f.pos AND one.path IN ('021Aa', '209Af')
    LEFT JOIN cells other ON other.idn = f.idn AND other.pos = f.pos AND other.path IN ('021Ad', '209Aa')
)
SELECT held.idn, y.value AS jahr, t.one AS tit_a, t.other AS tit_d, s.one AS standort,
    s.other AS signatur_a, 'rows' AS layout
FROM held
LEFT JOIN cells y ON y.idn = held.idn AND y.path = '011@a'
LEFT JOIN paired t ON t.idn = held.idn AND t.tag = '021A'
LEFT JOIN paired s ON s.idn = held.idn AND s.tag = '209A'
UNION ALL
SELECT idn,
    string_agg(value, '|' ORDER BY pos, sub_pos) FILTER (path = '011@a'),
    string_agg(value, '|' ORDER BY pos, sub_pos) FILTER (path = '021Aa'),
    string_agg(value, '|' ORDER BY pos, sub_pos) FILTER (path = '021Ad'),
    string_agg(value, '|' ORDER BY pos, sub_pos) FILTER (path = '209Af'),
    string_agg(value, '|' ORDER BY pos, sub_pos) FILTER (path = '209Aa'),
    'merged'
FROM held LEFT JOIN cells USING (idn) GROUP BY idn
