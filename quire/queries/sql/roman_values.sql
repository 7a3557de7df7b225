WITH tokens AS (
    SELECT token, count(*) AS uses, replace(token, '.', '') AS letters, [
        [1, 5, 10, 50, 100, 500, 1000][strpos('ivxlcdm', lower(s))] FOR s IN string_split(letters, '')
    ] AS symbols
    FROM (SELECT unnest(regexp_split_to_array(umfang, '[ ,]')) AS token FROM extract_rows)
    WHERE token <> '' GROUP BY token
)
SELECT token, uses, CASE WHEN regexp_full_match(letters, '[ivxlcdmIVXLCDM]+') THEN
    list_sum([CASE WHEN worth < symbols[i + 1] THEN -worth ELSE worth END FOR worth, i IN symbols])
END::BIGINT AS roman_value
FROM tokens
