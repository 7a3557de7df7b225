-- uses: daily_states, dates
SELECT collection, idn, einrichtung, exemplar, min(snapshot_date) AS valid_from,
    last(next_date ORDER BY month) AS valid_to, count(*) AS date_count,
    signatur_a, standort, ausleihcode, wert
FROM (
    SELECT *, month - row_number() OVER (
        PARTITION BY collection, idn, einrichtung, exemplar, signatur_a, standort, ausleihcode, wert
        ORDER BY month
    ) AS run
    FROM daily_states JOIN dates USING (collection, snapshot_date)
)
GROUP BY collection, idn, einrichtung, exemplar, signatur_a, standort, ausleihcode, wert, run
