-- uses: stored_subfields, links, load_blocklist
WITH filled AS (FROM stored_subfields WHERE value <> ''),
institutions AS (
    SELECT idn, pos, arg_min(nfc, sub_pos) FILTER (code = 'a' AND value <> '') AS einrichtung
    FROM stored_subfields WHERE tag = '101@' GROUP BY idn, pos
),
own_marks AS (
    SELECT s.idn, translate(nfc, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz') AS mark
    FROM stored_subfields s ASOF LEFT JOIN institutions i ON s.idn = i.idn AND s.pos > i.pos
    WHERE tag IN ('209A', '247C')
    WINDOW own_copy AS (PARTITION BY s.idn, einrichtung, occurrence)
    QUALIFY tag = '209A' AND code IN ('a', 'g') AND mark <> '' AND (
        NOT bool_or(tag = '247C') OVER own_copy
        OR bool_or(tag = '247C' AND code = '9' AND value IN ('009030115', '009033645')) OVER own_copy
    )
),
notes AS (
    SELECT idn AS target, note_no, nullif(bibliothek, '') IN ('009030115', '009033645') AS ours,
        translate(nfc_normalize(signatur), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz')
            AS mark
    FROM reproduction_sources
),
pairs AS (
    SELECT *, (
        SELECT min(note_no) FROM notes JOIN own_marks USING (mark)
        WHERE ours AND notes.target = linked.target AND own_marks.idn = linked.idn
    ) AS note_no
    FROM (SELECT DISTINCT idn, target FROM links WHERE tag IN ('039D', '039I')) linked
),
judged AS (
    SELECT idn, target AS target_idn,
        CASE
            WHEN target NOT IN (SELECT idn FROM catalog_records) THEN 'no_record'
            WHEN target NOT IN (SELECT idn FROM filled WHERE tag = '002@' AND code = '0' AND value LIKE 'O%')
                THEN 'not_online'
            WHEN note_no IS NOT NULL THEN 'own_copy'
            WHEN target NOT IN (SELECT target FROM notes) THEN 'no_note'
            WHEN target NOT IN (SELECT target FROM notes WHERE ours IS NOT FALSE) THEN 'other_library'
            ELSE 'unclear'
        END AS verdict,
        note_no, idn IN (SELECT idn FROM load_blocklist) AS blocked
    FROM pairs
)
SELECT *, verdict = 'own_copy' AND NOT blocked AS to_block FROM judged
