-- The project list with '' as null, and the numbers in its hand-typed cells.
SELECT *,
    CASE WHEN regexp_full_match(opening_angle, ' *-?[0-9]{1,9}(\.[0-9]+)? *')
        THEN opening_angle::DOUBLE END AS angle,
    CASE WHEN regexp_full_match(restoration_hours, ' *-?[0-9]{1,9}(\.[0-9]+)? *')
        THEN restoration_hours::DOUBLE END AS hours
FROM (
    SELECT row_no, digi, height_cm, thickness_cm,
        nullif(COLUMNS(* EXCLUDE (row_no, digi, height_cm, thickness_cm)), '')
    FROM project_list
)
