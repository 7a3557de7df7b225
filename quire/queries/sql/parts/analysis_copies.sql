-- uses: latest
SELECT * FROM latest
WHERE concat(f4105_9, f4241, f4243, f4256) = '' AND standort IS DISTINCT FROM 'DBSM/DA'
    AND concat(signatur_a, ' ', signatur_g) NOT LIKE '%angeb%'
    AND (collection = 'böm' OR concat(signatur_a, ' ', signatur_g) NOT ILIKE '%angeb%')
    AND CASE collection
        WHEN 'böm' THEN coalesce(bbg, '') NOT IN ('Hal', 'Hfl', 'Pa')
        WHEN 'böink' THEN coalesce(bbg, '') NOT LIKE '%Aaq%'
        WHEN 'ii' THEN ausleihcode IS DISTINCT FROM 'e'
        WHEN 'iii' THEN bbg IS DISTINCT FROM 'Hal' AND coalesce(bbg, '') NOT LIKE '%Aaq%'
            AND coalesce(signatur_g, '') NOT LIKE '%II 30,13%'
        WHEN 'iv' THEN jahr <= 1785 AND NOT regexp_matches(
            coalesce(signatur_a, ''), 'IV 205, 76|IV 205,76|IV 114, 15|IV 114, 13a'
        )
    END
