-- uses: load_blocklist
WITH sizes AS (
    SELECT collection, snapshot_date, count(*) AS rows_before,
        count(*) FILTER (idn NOT IN (SELECT idn FROM load_blocklist)) AS rows_after
    FROM extract_rows GROUP BY collection, snapshot_date
)
SELECT *,
    if(snapshot_date = max(snapshot_date) OVER dates, rows_before, 0) AS latest_before,
    if(snapshot_date = max(snapshot_date) FILTER (rows_after > 0) OVER dates, rows_after, 0)
        AS latest_after
FROM sizes WINDOW dates AS (PARTITION BY collection)
