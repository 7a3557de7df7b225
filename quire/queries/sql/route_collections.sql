-- uses: subfields=stored_subfields, routes
SELECT * EXCLUDE (record) FROM routes
