-- uses: copies=latest, pairs
SELECT *, rank() OVER (
    PARTITION BY collection
    ORDER BY shelf_key(signatur) NULLS FIRST, idn NULLS FIRST, akz NULLS FIRST, row_no NULLS FIRST
) AS position
FROM (
    SELECT label AS gruppe, e IS NOT NULL AS digi, row_no, akz, e.bbg AS bbg, idn,
        coalesce(signatur, e.signatur_a) AS signatur, e.signatur_g AS signatur_g, whitelist,
        height_cm, thickness_cm, damage, binding_type, binding_type_note, opening_angle,
        opening_angle_note, supervised, supervised_note, test_phase, test_phase_note,
        restoration_hours, restaurierung, remark, collection
    FROM pairs
)
