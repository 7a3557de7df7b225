-- uses: daily_states
SELECT collection, idn, einrichtung, exemplar, min(snapshot_date) OVER copy AS first_seen,
    snapshot_date AS last_seen, count(*) OVER copy AS date_count, signatur_a, standort, ausleihcode, wert
FROM daily_states
WINDOW copy AS (PARTITION BY collection, idn, einrichtung, exemplar)
QUALIFY snapshot_date = max(snapshot_date) OVER copy
