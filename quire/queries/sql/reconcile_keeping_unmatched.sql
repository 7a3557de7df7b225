-- uses: reconcile_list, copies=latest, pairs
SELECT m.* REPLACE (
    coalesce(old.bbg, m.bbg) AS bbg,
    coalesce(old.signatur_g, m.signatur_g) AS signatur_g,
    coalesce(old.signatur_a, m.signatur_a) AS signatur_a,
    coalesce(old.titel, m.titel) AS titel,
    coalesce(old.stuecktitel, m.stuecktitel) AS stuecktitel,
    coalesce(old.wert, m.wert) AS wert
)
FROM reconcile_list m LEFT JOIN (SELECT * FROM pairs WHERE e IS NULL) old ON m.row_no = old.row_no
