-- uses: ingest_dump, stored_subfields
WITH delivered AS (
    SELECT * FROM ingest_dump QUALIFY line_no = max(line_no) OVER (PARTITION BY idn)
)
SELECT idn,
    CASE WHEN idn IN (SELECT idn FROM catalog_records) THEN 'replaced' ELSE 'inserted' END AS outcome,
    line_no, max(pos) + 1 AS field_count,
    first(value ORDER BY pos, sub_pos) FILTER (tag = '021A' AND code = 'a') AS tit_a
FROM delivered GROUP BY idn, line_no
UNION ALL
SELECT idn, 'kept', NULL, count(DISTINCT pos)::INT,
    first(value ORDER BY pos, sub_pos) FILTER (tag = '021A' AND code = 'a')
FROM catalog_records LEFT JOIN stored_subfields USING (idn)
WHERE idn NOT IN (SELECT idn FROM delivered) GROUP BY idn
