-- uses: copies=latest, pairs
SELECT collection,
    CASE WHEN row_no IS NULL THEN 'new' WHEN e IS NULL THEN 'list_only' ELSE 'matched' END AS outcome,
    digi AS old_digi, new_digi, count(*) AS row_count,
    count(row_no) FILTER (signatur_a IS DISTINCT FROM e.signatur_a) AS shelfmark_changes
FROM pairs GROUP BY ALL
