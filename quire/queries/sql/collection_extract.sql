-- uses: chosen=production_copies, ordered_extract
SELECT * FROM ordered_extract WHERE collection <> 'schreibmeister'
