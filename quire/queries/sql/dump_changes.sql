-- uses: ingest_dump, stored_subfields
WITH delivered AS (
    SELECT * FROM ingest_dump QUALIFY line_no = max(line_no) OVER (PARTITION BY idn)
), sides AS (
    SELECT idn, tag, dense_rank() OVER (PARTITION BY idn, tag ORDER BY pos) AS nth,
        occurrence, sub_pos, code, value
    FROM delivered
    UNION ALL
    SELECT idn, tag, dense_rank() OVER (PARTITION BY idn, tag ORDER BY pos),
        occurrence, sub_pos, code, nfc
    FROM stored_subfields WHERE tag IS NOT NULL
), one_sided AS (SELECT *, count(*) AS sides FROM sides GROUP BY ALL HAVING count(*) = 1)
SELECT idn, 'changed' AS change_type, string_agg(DISTINCT tag, ',' ORDER BY tag) AS changed_tags
FROM one_sided
WHERE idn IN (SELECT idn FROM delivered INTERSECT SELECT idn FROM catalog_records) GROUP BY idn
UNION ALL
SELECT idn, 'new', NULL FROM (SELECT idn FROM delivered EXCEPT SELECT idn FROM catalog_records)
UNION ALL
SELECT idn, 'withdrawn', NULL FROM (SELECT idn FROM catalog_records EXCEPT SELECT idn FROM delivered)
