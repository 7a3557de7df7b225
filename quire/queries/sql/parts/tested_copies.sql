-- uses: build_copies
-- The copies with the outcome of the five copy rules.
SELECT *,
    bibliothek IS NULL OR bibliothek IN ('009030115', '009033645') AS rule1,
    coalesce(starts_with(signatur_a, MAP {
        'böm': 'Bö', 'böink': 'Bö', 'ii': 'II ', 'iii': 'III', 'iv': 'IV'
    }[collection]), false) AS rule2,
    concat(signatur_a, ' ', signatur_g) NOT ILIKE '%angeb%' AS rule3,
    standort IS DISTINCT FROM 'DBSM/DA' AS rule4,
    coalesce(ausleihcode, '') NOT LIKE '%e%' AS rule5
FROM build_copies
