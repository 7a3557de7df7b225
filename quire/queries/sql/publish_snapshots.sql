SELECT collection, snapshot_date, strftime(snapshot_date, '%y-%m-%d') AS run_stamp,
    count(*) AS row_count, count(DISTINCT idn) AS title_count,
    sum(length(concat(titel, stuecktitel)))::BIGINT AS text_length,
    CASE WHEN snapshot_date = max(snapshot_date) OVER (PARTITION BY collection) THEN count(*) END
        AS latest_rows
FROM extract_rows GROUP BY collection, snapshot_date
