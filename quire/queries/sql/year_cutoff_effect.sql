-- uses: latest_pages
SELECT *, sum(row_count) OVER years::BIGINT AS rows_admitted,
    sum(pages) OVER years::BIGINT AS pages_admitted,
    rows_admitted / sum(row_count) OVER (PARTITION BY collection) AS share_admitted
FROM (
    SELECT collection, jahr, count(*) AS row_count, coalesce(sum(normpages), 0)::BIGINT AS pages
    FROM latest_pages WHERE jahr IS NOT NULL GROUP BY ALL
)
WINDOW years AS (PARTITION BY collection ORDER BY jahr)
