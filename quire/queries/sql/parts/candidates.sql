-- uses: tested_copies, build_titles, load_blocklist
-- Every copy with its title, its year as a number, and the list of the production tests it passes.
WITH joined AS (
    SELECT c.*, t.* EXCLUDE (collection, idn, jahr), t.idn IS NOT NULL AS has_title,
        c.idn IN (SELECT idn FROM load_blocklist) AS blocked,
        CASE WHEN c.collection = 'schreibmeister'
            THEN regexp_replace(regexp_replace(t.jahr, '[xX]', '0', 'g'), '[\[\]]', '', 'g')
            ELSE replace(t.jahr, 'X', '0')
        END AS digits
    FROM tested_copies c LEFT JOIN build_titles t ON c.collection = t.collection AND c.idn = t.idn
)
SELECT *,
    CASE WHEN digits IS NULL THEN 0 WHEN regexp_full_match(digits, '[0-9]{1,9}') THEN digits::INT END
        AS jahr,
    [rule1, rule2, rule3, rule4, rule5, has_title] || [
        passed OR NOT has_title FOR passed IN [
            collection <> 'iv' OR coalesce(jahr <= 1785, false),
            NOT blocked, f4241 IS NULL, f4105_9 IS NULL, f4243 IS NULL,
            coalesce(bbg NOT IN ('Hal', 'Hfl', 'Pa') AND bbg NOT LIKE '%Aaq%', false)
        ]
    ] AS passed,
    [
        'library', 'prefix', 'bound_with', 'exhibition', 'loan_code', 'no_title', 'year',
        'blocklist', 'larger_unit', 'composite', 'parallel_edition', 'record_type'
    ] AS reasons
FROM joined
