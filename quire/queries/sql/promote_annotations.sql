-- uses: stream_cell_notes
WITH notes AS (
    SELECT row_no, map(list(column_name), list(note_text)) AS texts FROM stream_cell_notes GROUP BY row_no
)
SELECT project_list.* REPLACE (
    coalesce(texts['binding_type'], binding_type_note) AS binding_type_note,
    coalesce(texts['opening_angle'], opening_angle_note) AS opening_angle_note,
    coalesce(texts['supervised'], supervised_note) AS supervised_note,
    coalesce(texts['test_phase'], test_phase_note) AS test_phase_note
)
FROM project_list LEFT JOIN notes USING (row_no)
