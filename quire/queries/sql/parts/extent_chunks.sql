-- The numbers before each unit of an extent statement, and the unit's factor.
WITH pattern AS (SELECT '([^BS]+) Bl|([^BS]+) (?:S$|S[^p]|Bo)|([^BS]+) Sp' AS chunk), chunks AS (
    SELECT umfang, unnest(regexp_extract_all(umfang, chunk, 0)) AS whole,
        unnest(regexp_extract_all(umfang, chunk, 1)) AS leaves,
        unnest(regexp_extract_all(umfang, chunk, 2)) AS pages,
        unnest(regexp_extract_all(umfang, chunk, 3)) AS columns
    FROM (SELECT DISTINCT umfang, (FROM pattern) AS chunk FROM extract_rows)
    WHERE NOT regexp_matches(umfang, '[0-9]{10}')
)
SELECT umfang, CASE WHEN leaves <> '' THEN 2 WHEN pages <> '' THEN 1 ELSE 0.5 END AS factor,
    regexp_replace(
        concat(leaves, pages, "columns"), '[0-9ivxdclmIVXDCLM]+,? \[?(das heißt|i. ?e.)', '', 'g'
    ) AS phrase
FROM chunks WHERE NOT contains(whole, '-')
