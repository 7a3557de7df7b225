-- uses: chosen=draft_copies, ordered_extract
SELECT * FROM ordered_extract
