-- uses: copies=latest, pairs
SELECT collection,
    rank() OVER (
        PARTITION BY collection
        ORDER BY shelf_key(signatur) NULLS FIRST, shelf_key(e.signatur_a) NULLS FIRST,
            idn NULLS FIRST, akz NULLS FIRST, row_no NULLS FIRST
    ) AS position,
    row_no, gruppe, digi, portal_link, akz, idn, signatur, bbg AS bbg_excel,
    signatur_g AS signatur_g_excel, signatur_a AS signatur_a_excel, titel, stuecktitel,
    wert AS wert_excel, whitelist, height_cm, thickness_cm, damage, binding_type, binding_type_note,
    opening_angle, opening_angle_note, supervised, supervised_note, test_phase, test_phase_note,
    restoration_hours, restaurierung, remark, e.bbg AS bbg_df, e.standort AS standort,
    e.signatur_g AS signatur_g_df, e.signatur_a AS signatur_a_df, e.umfang AS umfang,
    e.bibliothek AS bibliothek, e.wert AS wert_df, e.jahr AS jahr,
    CASE WHEN e IS NOT NULL THEN 'Ja' END AS digitalisieren
FROM pairs
