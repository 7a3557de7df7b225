-- uses: subfields=held_subfields, title_rows=dump_title_rows, copy_lines=dump_copy_lines
-- uses: chosen=production_copies, ordered_extract
SELECT * FROM ordered_extract
