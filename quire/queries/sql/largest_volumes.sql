-- uses: latest_pages
SELECT collection,
    row_number() OVER (PARTITION BY collection ORDER BY normpages DESC, idn, umfang) AS position,
    idn, umfang, normpages, count(*) AS row_count
FROM latest_pages WHERE normpages > 0 GROUP BY collection, idn, umfang, normpages QUALIFY position <= 20
