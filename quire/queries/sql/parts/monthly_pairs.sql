-- uses: pairs
SELECT * REPLACE (
    nullif(regexp_replace(e.titel, ' : $', ''), '') AS titel,
    nullif(regexp_replace(e.stuecktitel, ' : $', ''), '') AS stuecktitel
) FROM pairs
