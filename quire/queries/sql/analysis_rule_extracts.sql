-- uses: chosen=analysis_copies, ordered_extract
SELECT * FROM ordered_extract
