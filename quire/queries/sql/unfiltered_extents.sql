-- uses: latest_pages
SELECT collection, * EXCLUDE (collection, snapshot_date) FROM latest_pages
WHERE collection IN ('böink', 'schreibmeister')
