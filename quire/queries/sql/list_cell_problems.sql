-- uses: list_rows
SELECT row_no, 'idn_missing' AS problem, collection, idn AS cell FROM list_rows WHERE idn IS NULL
UNION ALL
SELECT row_no, 'akz_missing', collection, NULL FROM list_rows WHERE akz IS NULL
UNION ALL
SELECT row_no, 'signatur_missing', collection, NULL FROM list_rows WHERE signatur IS NULL
UNION ALL
SELECT row_no, 'idn_malformed', collection, idn FROM list_rows
WHERE NOT regexp_full_match(idn, '[0-9]{8,9}[0-9X]')
UNION ALL
SELECT row_no, 'angle_not_number', collection, opening_angle FROM list_rows
WHERE opening_angle IS NOT NULL AND angle IS NULL
UNION ALL
SELECT row_no, 'hours_not_number', collection, restoration_hours FROM list_rows
WHERE restoration_hours IS NOT NULL AND hours IS NULL
UNION ALL
SELECT row_no, 'whitelist_overridden', collection, whitelist FROM list_rows
WHERE whitelist IS NOT NULL AND angle = 0
