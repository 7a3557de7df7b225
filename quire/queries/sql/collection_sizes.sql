SELECT *, copy_count - lag(copy_count) OVER (PARTITION BY collection ORDER BY snapshot_date) AS copy_change
FROM (
    SELECT collection, snapshot_date, count(*) AS row_count, count(DISTINCT idn) AS title_count,
        count(DISTINCT (idn, einrichtung, exemplar)) AS copy_count
    FROM extract_rows GROUP BY ALL
)
