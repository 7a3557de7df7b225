-- uses: held_subfields
WITH filled AS (
    SELECT * FROM held_subfields WHERE value <> ''
), links AS (
    SELECT DISTINCT record, idn, pos, tag FROM held_subfields
    SEMI JOIN (FROM filled WHERE code = '9') USING (record, tag)
    WHERE tag IN ('039D', '039I')
), shown AS (
    SELECT *, tag || code AS path FROM filled
    ANTI JOIN (
        FROM filled WHERE tag = '209A' AND code = 'x' AND regexp_full_match(value, '0[1-8]')
    ) USING (record, pos)
)
SELECT if(tag = '039D', 'parallel', 'reproduction') AS export_name, record AS line_no, idn,
    value_1, value_2, value_3, value_4, value_5
FROM links
LEFT JOIN (SELECT record, pos, value AS value_1 FROM filled WHERE code = '9') USING (record, pos)
LEFT JOIN (SELECT record, pos, value AS value_2 FROM filled WHERE code = 'l') USING (record, pos)
LEFT JOIN (SELECT record, pos, value AS value_3 FROM filled WHERE code = 't') USING (record, pos)
LEFT JOIN (SELECT record, pos, value AS value_4 FROM filled WHERE code = 'x') USING (record, pos)
LEFT JOIN (SELECT record, pos, value AS value_5 FROM filled WHERE code = 'y') USING (record, pos)
UNION ALL
SELECT 'exhibited', record, idn,
    string_agg(value, '|' ORDER BY pos, sub_pos) FILTER (path = '021Aa'),
    string_agg(value, '|' ORDER BY pos, sub_pos) FILTER (path = '209Aa'),
    string_agg(value, '|' ORDER BY pos, sub_pos) FILTER (path = '209Af'),
    string_agg(value, '|' ORDER BY pos, sub_pos) FILTER (path = '209Ca'),
    string_agg(value, '|' ORDER BY pos, sub_pos) FILTER (path = '237Aa')
FROM (SELECT DISTINCT record, idn FROM filled WHERE tag = '209A' AND code = 'f' AND value = 'DBSM/DA')
LEFT JOIN shown USING (record, idn)
GROUP BY record, idn
