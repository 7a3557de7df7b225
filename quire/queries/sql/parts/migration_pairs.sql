-- uses: pairs
SELECT * REPLACE (
    e.titel AS titel, e.stuecktitel AS stuecktitel,
    CASE WHEN row_no IS NOT NULL THEN akz END AS akz,
    CASE WHEN row_no IS NOT NULL THEN idn END AS idn
) FROM pairs
