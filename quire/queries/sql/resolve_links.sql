-- uses: links, stored_subfields
WITH targets AS (
    SELECT idn AS target,
        first(nfc ORDER BY pos, sub_pos) FILTER (tag = '002@' AND code = '0') AS target_bbg,
        first(nfc ORDER BY pos, sub_pos) FILTER (tag = '021A' AND code = 'a') AS target_title
    FROM stored_subfields WHERE value <> '' GROUP BY idn
)
SELECT DISTINCT idn, tag, target AS target_idn,
    CASE
        WHEN idn = target THEN 'self'
        WHEN target IN (SELECT idn FROM catalog_records) THEN 'found'
        ELSE 'missing'
    END AS link_status,
    target_bbg, target_title,
    idn <> target AND EXISTS (
        SELECT 1 FROM links back WHERE back.idn = l.target AND back.target = l.idn AND back.tag = l.tag
    ) AS mutual
FROM links l LEFT JOIN targets USING (target)
