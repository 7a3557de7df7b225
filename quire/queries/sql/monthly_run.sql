-- uses: copies=extract_from_dump, merged_lists
SELECT *, '24-04-08' AS run_stamp FROM merged_lists
