-- uses: copies=latest, pairs, page_counts
SELECT collection, angle, count(*) AS book_count,
    count(*) FILTER (coalesce(normpages, 0) = 0) AS uncounted_books,
    coalesce(sum(normpages), 0)::BIGINT AS pages,
    coalesce(sum(normpages) FILTER (supervised IS NOT NULL), 0)::BIGINT AS supervised_pages,
    coalesce(sum(normpages) FILTER (new_mark = 'x'), 0)::BIGINT AS restoration_pages
FROM pairs LEFT JOIN page_counts p ON p.umfang = e.umfang
WHERE new_digi GROUP BY collection, angle
