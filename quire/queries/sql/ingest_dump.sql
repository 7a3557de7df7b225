-- uses: dump_subfields
WITH placed AS (
    SELECT *, max(pos) FILTER (tag = '101@') OVER (PARTITION BY line_no ORDER BY pos) AS opening
    FROM dump_subfields
), institutions AS (
    SELECT line_no, pos AS opening, arg_min(value, sub_pos) AS name
    FROM dump_subfields WHERE tag = '101@' AND code = 'a' GROUP BY line_no, pos
)
SELECT line_no, pos, sub_pos, nfc_normalize(idn) AS idn, tag, occurrence,
    CASE WHEN tag NOT LIKE '0%' THEN nfc_normalize(name) END AS institution,
    code, nfc_normalize(value) AS value
FROM placed LEFT JOIN institutions USING (line_no, opening)
