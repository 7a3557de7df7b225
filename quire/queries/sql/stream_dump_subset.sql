-- uses: held_lines, dump_rejects
SELECT line_no, 'subset' AS destination, idn, reason, byte_count FROM held_lines
UNION ALL
SELECT line_no, 'rejects', NULL, reason, byte_count FROM dump_rejects
