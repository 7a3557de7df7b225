-- uses: promote_annotations
WITH cells AS (
    SELECT base.collection, row_no,
        unnest(['binding_type_note', 'opening_angle_note', 'supervised_note', 'test_phase_note'])
            AS column_name,
        unnest([base.binding_type_note, base.opening_angle_note, base.supervised_note,
            base.test_phase_note]) AS earlier,
        unnest([late.binding_type_note, late.opening_angle_note, late.supervised_note,
            late.test_phase_note]) AS later
    FROM project_list base JOIN promote_annotations late USING (row_no)
)
SELECT collection, row_no, column_name, nullif(earlier, '') AS base_cell,
    nullif(later, '') AS edited_cell, nullif(earlier, '') AS current_cell, 'applied' AS outcome
FROM cells WHERE nullif(earlier, '') IS DISTINCT FROM nullif(later, '')
