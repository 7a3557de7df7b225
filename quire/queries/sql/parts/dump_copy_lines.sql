-- uses: copy_export
SELECT row_number() OVER (ORDER BY collection, record, seq) AS line_no, collection, line
FROM copy_export
