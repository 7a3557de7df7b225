-- uses: load_blocklist
SELECT collection, nullif(akz, '') AS akz, nullif(idn, '') AS idn FROM extract_rows
WHERE idn NOT IN (SELECT idn FROM load_blocklist)
EXCEPT
SELECT collection, nullif(akz, ''), nullif(idn, '') FROM project_list
