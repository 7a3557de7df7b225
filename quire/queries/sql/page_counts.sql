-- uses: phrases=extent_chunks, phrase_sums
SELECT umfang, CASE WHEN NOT regexp_matches(umfang, '[0-9]{10}') THEN
    coalesce(counted, 0) + coalesce(list_sum([
        abs(ends[1]::BIGINT - ends[2]::BIGINT) FOR ends IN [
            regexp_extract_all(span, '[0-9]+')
            FOR span IN regexp_extract_all(umfang, 'S\.? [0-9]+ ?- ?[0-9]+')
        ]
    ]), 0)
END::BIGINT AS normpages
FROM (SELECT DISTINCT umfang FROM extract_rows WHERE umfang IS NOT NULL)
LEFT JOIN (
    SELECT umfang, sum(floor(total::BIGINT * factor))::BIGINT AS counted FROM phrase_sums GROUP BY umfang
) USING (umfang)
