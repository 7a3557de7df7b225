-- uses: candidates
SELECT * FROM candidates
WHERE NOT blocked AND (
    collection = 'schreibmeister'
    OR rule2 AND rule4 AND standort <> '' AND f4105_9 IS NULL AND CASE collection
        WHEN 'böm' THEN rule1 AND signatur_a NOT ILIKE '%angeb%' AND f4241 IS NULL
            AND bbg NOT IN ('Hal', 'Hfl', 'Pa')
        WHEN 'böink' THEN rule3 AND f4243 IS NULL AND coalesce(bbg, '') NOT LIKE '%Aaq%'
        ELSE rule1 AND rule3 AND rule5 AND f4241 IS NULL AND CASE collection
            WHEN 'ii' THEN true
            WHEN 'iii' THEN bbg <> 'Hal' AND bbg NOT LIKE '%Aaq%' AND signatur_a NOT LIKE '%II 30,13%'
            WHEN 'iv' THEN jahr <= 1785
                AND NOT regexp_matches(signatur_a, 'IV 205, 76|IV 205,76|IV 114, 15|IV 114, 13a')
        END
    END
)
