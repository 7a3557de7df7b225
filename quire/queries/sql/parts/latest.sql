-- Each collection's newest extract.
SELECT * FROM extract_rows QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY collection)
