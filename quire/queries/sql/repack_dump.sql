SELECT CASE WHEN writable THEN row_number() OVER (PARTITION BY writable ORDER BY line_no) END AS line_no,
    octet_length(line) AS byte_count, md5(line) AS line_md5
FROM (SELECT *, NOT regexp_matches(hex(line), '^(..)*0A') AS writable FROM dump_lines)
