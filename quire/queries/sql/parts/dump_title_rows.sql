-- uses: title_export
SELECT row_number() OVER (ORDER BY collection, record) AS row_no, * EXCLUDE (record)
FROM title_export
QUALIFY record = min(record) OVER (PARTITION BY collection, idn)
