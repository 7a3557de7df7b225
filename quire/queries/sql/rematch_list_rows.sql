-- uses: copies=latest, pairs
WITH cleaned AS (
    SELECT *, string_split(akz, '') AS letters, [
        nullif(translate(
            nfc_normalize(cell), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz'
        ), '')
        FOR cell IN [akz, coalesce(signatur, e.signatur_a)]
    ] AS clean
    FROM pairs
), compared AS (
    SELECT l.row_no, c.idn, c.akz, l.collection, CASE
        WHEN l.clean[1] = c.clean[1] THEN 1
        WHEN l.idn = c.idn AND l.clean[1] IS NOT NULL AND c.clean[1] IS NOT NULL AND list_bool_or([
            l.letters[:i - 1] = c.letters[:i - 1] AND (
                l.letters[i + 1:] IN (c.letters[i + 1:], c.letters[i:])
                OR l.letters[i:] = c.letters[i + 1:]
            ) FOR i IN range(1, len(l.letters) + 2)
        ]) THEN 2
        WHEN l.clean[2] = c.clean[2] THEN 3
    END AS strength
    FROM (FROM cleaned WHERE e IS NULL) l JOIN (FROM cleaned WHERE row_no IS NULL) c USING (collection)
)
SELECT row_no, idn, akz, collection, ['akz', 'typo', 'shelfmark'][min(strength)] AS reason
FROM compared WHERE strength IS NOT NULL GROUP BY ALL
