-- uses: stored_subfields
WITH fields AS (
    SELECT idn, pos, concat_ws('/', tag, occurrence) || ' '
        || string_agg(chr(31) || code || value, '' ORDER BY sub_pos) || chr(30) AS field
    FROM stored_subfields WHERE tag IS NOT NULL GROUP BY idn, pos, tag, occurrence
), lines AS (
    SELECT idn, string_agg(field, '' ORDER BY pos) AS line FROM fields GROUP BY idn
), held AS (
    SELECT idn,
        bool_or(regexp_matches(code || value, '[\n\x1e\x1f]')) AS has_delimiter,
        bool_or(value IS NOT NULL AND length(code) <> 1) AS has_bad_code
    FROM stored_subfields WHERE tag IS NOT NULL GROUP BY idn
    HAVING bool_or(tag = '017A' AND code = 'a' AND starts_with(value, 'yy')
        OR tag = '209A' AND code = 'f' AND starts_with(value, 'DBSM')
        OR tag = '247C' AND code = '9' AND value = '009033645')
)
SELECT idn, line,
    CASE
        WHEN has_delimiter THEN 'delimiter'
        WHEN has_bad_code THEN 'code'
        WHEN NOT regexp_full_match(
            line, '([012][0-9]{2}[A-Z@](/[0-9]{2,3})? (\x1f[A-Za-z0-9][^\x1e\x1f]*)+\x1e)+'
        ) THEN 'syntax'
        WHEN regexp_extract(line, '(?:^|\x1e)003@[^\x1e]*?\x1f0([^\x1e\x1f]*)', 1) = '' THEN 'no_id'
    END AS reason
FROM lines JOIN held USING (idn)
