-- Each copy's greatest state per date.
SELECT collection, idn, einrichtung, exemplar, snapshot_date, signatur_a, standort, ausleihcode, wert
FROM extract_rows
QUALIFY row_number() OVER (
    PARTITION BY collection, idn, einrichtung, exemplar, snapshot_date
    ORDER BY signatur_a DESC NULLS LAST, standort DESC NULLS LAST, ausleihcode DESC NULLS LAST,
        wert DESC NULLS LAST
) = 1
