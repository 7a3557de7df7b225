-- The rows of "phrases" with the sum of the Arabic and Roman numbers in each phrase.
SELECT *, coalesce(list_sum(regexp_extract_all(phrase, '[0-9]+')::HUGEINT[]), 0) + coalesce(list_sum([
    list_sum([CASE WHEN worth < symbols[i + 1] THEN -worth ELSE worth END FOR worth, i IN symbols])
    FOR symbols IN [
        [[1, 5, 10, 50, 100, 500, 1000][strpos('ivxlcdm', s)] FOR s IN string_split(numeral, '')]
        FOR numeral IN regexp_extract_all(lower(phrase), '([ivxlcdm]+) ', 1)
    ]
]), 0) AS total
FROM phrases
