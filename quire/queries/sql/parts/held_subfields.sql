-- uses: held_lines, ingest_dump
-- In the form of stored_subfields, with the line as the record.
SELECT line_no AS record, idn, pos, sub_pos, tag, occurrence, code, value, value AS nfc
FROM ingest_dump WHERE line_no IN (SELECT line_no FROM held_lines)
