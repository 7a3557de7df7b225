SELECT *, row_number() OVER in_order AS month, lag(snapshot_date) OVER in_order AS previous_date,
    lead(snapshot_date) OVER in_order AS next_date
FROM (SELECT DISTINCT collection, snapshot_date FROM extract_rows)
WINDOW in_order AS (PARTITION BY collection ORDER BY snapshot_date)
