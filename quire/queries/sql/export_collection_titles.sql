-- uses: subfields=stored_subfields, title_export
SELECT * EXCLUDE (record) FROM title_export
