SELECT row_no, column_name, count(*) OVER cell AS note_count, note_id, noted_at,
    left(note, nullif(strpos(note, ':'), 0) - 1) AS author,
    substr(note, nullif(strpos(note, ':'), 0) + 1) AS note_text
FROM (SELECT DISTINCT * FROM cell_notes WHERE note IS NOT NULL)
WINDOW cell AS (PARTITION BY row_no, column_name)
QUALIFY row_number() OVER (cell ORDER BY noted_at DESC, note_id DESC) = 1
