-- uses: checked_lines, dump_subfields
SELECT * FROM checked_lines
WHERE line_no IN (
    SELECT line_no FROM dump_subfields
    WHERE tag = '017A' AND code = 'a' AND starts_with(value, 'yy')
        OR tag = '209A' AND code = 'f' AND starts_with(value, 'DBSM')
        OR tag = '247C' AND code = '9' AND value = '009033645'
)
