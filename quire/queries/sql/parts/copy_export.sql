-- uses: routes
-- The copy text of the records in "subfields".
WITH lines AS (
    SELECT record, pos, concat(
        tag, '/' || occurrence, string_agg(' $' || code || ' ' || nfc, '' ORDER BY sub_pos)
    ) AS line
    FROM subfields WHERE tag IN ('003@', '101@', '209A', '209C', '220C', '237A', '247C')
    GROUP BY record, pos, tag, occurrence
    HAVING count(*) FILTER (tag = '209A' AND code = 'x' AND regexp_full_match(value, '0[1-8]')) = 0
)
SELECT record, collection, idn,
    row_number() OVER (PARTITION BY record, collection ORDER BY pos)::INT AS seq, line
FROM routes JOIN lines USING (record) WHERE for_copies
