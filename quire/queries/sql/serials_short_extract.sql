-- uses: latest
SELECT idn, akz, bbg, signatur_g, jahr, titel, stuecktitel,
    rank() OVER (ORDER BY shelf_key(signatur_g) NULLS FIRST, idn, akz NULLS FIRST) AS position
FROM latest WHERE collection = 'iv' AND bbg = 'Abvz' AND jahr <= 1785
