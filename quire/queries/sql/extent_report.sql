-- uses: latest_pages
SELECT idn, akz, bbg, standort, signatur_g, signatur_a, titel, stuecktitel, umfang, normpages, f4243,
    f4256, f4241, f4105_9, f4105_g, ausleihcode, sig_komm, f4801_a, bibliothek, einrichtung, exemplar,
    wert, jahr, collection, rank() OVER (ORDER BY normpages) AS position
FROM latest_pages
WHERE normpages > 0 AND coalesce(signatur_a, '') NOT LIKE '%Frag%' AND coalesce(bbg, '') NOT LIKE '%Qd%'
