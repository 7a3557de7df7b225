-- uses: stored_subfields
SELECT tag, code, sum(used)::BIGINT AS value_count, sum(blank)::BIGINT AS empty_count,
    count(*) AS record_count, max(used) AS max_per_record, max(longest)::INT AS max_length
FROM (
    SELECT tag, code, count(*) AS used, count(*) FILTER (coalesce(value, '') = '') AS blank,
        max(length(coalesce(value, ''))) AS longest
    FROM stored_subfields WHERE tag IS NOT NULL AND code IS NOT NULL GROUP BY tag, code, idn
)
GROUP BY tag, code
