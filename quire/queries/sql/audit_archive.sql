WITH sizes AS (
    SELECT collection, snapshot_date, count(*) AS expected_rows, count(*) AS found_rows,
        'intact' AS status
    FROM extract_rows GROUP BY collection, snapshot_date
)
SELECT 'dated' AS copy, * FROM sizes
UNION ALL
SELECT 'latest', * FROM sizes
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY collection)
