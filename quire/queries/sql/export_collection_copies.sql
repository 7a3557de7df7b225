-- uses: subfields=stored_subfields, copy_export
SELECT * EXCLUDE (record) FROM copy_export
