-- uses: field_lines
SELECT line_no, generate_subscripts(subfields, 1)::INT AS seq, collection, record_line, idn,
    einrichtung, tag, occurrence, unnest(subfields, recursive := true)
FROM field_lines
