-- uses: candidates
SELECT * FROM candidates
WHERE CASE WHEN collection = 'schreibmeister'
    THEN has_title AND jahr <= 1830 AND NOT blocked AND f4105_9 IS NULL
    ELSE list_bool_and(passed)
END
