-- Every dump line with its text, its id and what is wrong with it.
SELECT line_no, octet_length(line)::BIGINT AS byte_count, try(decode(line)) AS record,
    regexp_extract(record, '(?:^|\x1e)003@[^\x1e]*?\x1f0([^\x1e\x1f]*)', 1) AS idn,
    CASE
        WHEN byte_count = 0 THEN 'empty'
        WHEN record IS NULL THEN 'encoding'
        WHEN NOT regexp_full_match(
            record, '([012][0-9]{2}[A-Z@](/[0-9]{2,3})? (\x1f[A-Za-z0-9][^\x1e\x1f]*)+\x1e)+'
        ) THEN 'syntax'
        WHEN idn = '' THEN 'no_id'
    END AS reason
FROM dump_lines
