-- uses: candidates
SELECT record_line, collection, idn, einrichtung, exemplar, signatur_a,
    coalesce(reasons[list_position(passed, false)], 'kept') AS reason
FROM candidates WHERE collection IN ('böm', 'böink', 'ii', 'iii', 'iv')
