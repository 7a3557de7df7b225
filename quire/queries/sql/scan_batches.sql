-- uses: latest_pages
SELECT collection, row_number() OVER shelves AS position, * EXCLUDE (collection),
    (sum(pages) OVER shelves - pages)::BIGINT AS pages_before, 1 + pages_before // 10000 AS batch_no
FROM (
    SELECT DISTINCT collection, idn, einrichtung, exemplar, signatur_a, umfang,
        coalesce(normpages, 0) AS pages
    FROM latest_pages
)
WINDOW shelves AS (
    PARTITION BY collection
    ORDER BY shelf_key(signatur_a) NULLS FIRST, idn, einrichtung NULLS FIRST, exemplar,
        signatur_a NULLS FIRST, umfang NULLS FIRST
)
