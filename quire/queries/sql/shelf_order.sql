SELECT collection, signatur_a, count(*) AS row_count,
    rank() OVER (PARTITION BY collection ORDER BY shelf_key(signatur_a) NULLS FIRST) AS position
FROM extract_rows GROUP BY collection, signatur_a
