-- uses: production_copies, draft_copies
SELECT collection, idn, einrichtung, exemplar, min(effect) AS effect,
    min(nullif(signatur_a, '')) AS signatur_a
FROM (SELECT *, 'removed' AS effect FROM production_copies UNION ALL SELECT *, 'added' FROM draft_copies)
GROUP BY ALL HAVING count(DISTINCT effect) = 1
