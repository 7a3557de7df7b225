-- The rows of "chosen" as an extract: '' as null, with positions.
SELECT collection,
    rank() OVER (
        PARTITION BY collection ORDER BY shelf_key(signatur_a) NULLS FIRST, idn NULLS FIRST,
            einrichtung NULLS FIRST, exemplar NULLS FIRST
    ) AS position,
    * EXCLUDE (collection)
FROM (
    SELECT nullif(COLUMNS(* EXCLUDE (jahr)), ''), jahr FROM (
        SELECT collection, idn, akz, bbg, standort, signatur_g, signatur_a, titel, stuecktitel, umfang,
            f4243, f4256, f4241, f4105_9, f4105_g, ausleihcode, sig_komm, f4801_a, bibliothek,
            einrichtung, exemplar, wert, jahr
        FROM chosen
    )
)
