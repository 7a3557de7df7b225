-- uses: copies=latest, merged_lists
SELECT * FROM merged_lists
