-- uses: copies=production_copies, merged_lists
SELECT * FROM merged_lists
