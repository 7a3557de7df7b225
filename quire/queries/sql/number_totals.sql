-- uses: phrases=extent_phrases, phrase_sums
SELECT umfang, total::BIGINT AS as_pages, as_pages * 2 AS as_leaves, as_pages // 2 AS as_columns
FROM (SELECT DISTINCT umfang FROM extract_rows WHERE umfang IS NOT NULL)
LEFT JOIN phrase_sums USING (umfang)
