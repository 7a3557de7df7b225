-- uses: checked_lines
SELECT line_no, reason, byte_count FROM checked_lines WHERE reason IS NOT NULL
