SELECT collection, idn, akz, bbg, standort, signatur_g, signatur_a, titel, stuecktitel, umfang,
    f4243, f4256, f4241, f4105_9, f4105_g, ausleihcode, sig_komm, f4801_a, bibliothek, einrichtung,
    exemplar, wert, jahr, snapshot_date, 1 - count(*) AS change
FROM extract_rows
WHERE snapshot_date IN (SELECT max(snapshot_date) FROM extract_rows GROUP BY collection)
GROUP BY ALL HAVING count(*) > 1
