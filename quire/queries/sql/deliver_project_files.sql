-- uses: reconcile_list
WITH delivered AS (SELECT unnest(['böm', 'böink', 'ii', 'iii', 'iv', 'schreibmeister']) AS collection),
cells AS (
    SELECT collection, snapshot_date, jahr, nullif(COLUMNS(* EXCLUDE (collection, snapshot_date, jahr)), '')
    FROM extract_rows SEMI JOIN delivered USING (collection)
),
extracts AS (
    SELECT *, strftime(snapshot_date, '%y-%m-%d') AS stamp,
        snapshot_date = max(snapshot_date) OVER (PARTITION BY collection) AS is_latest,
        rank() OVER (
            PARTITION BY collection, snapshot_date
            ORDER BY shelf_key(signatur_a) NULLS FIRST, idn NULLS FIRST, einrichtung NULLS FIRST,
                exemplar NULLS FIRST
        ) AS position
    FROM cells
),
filed AS (
    SELECT file_path, position, idn, akz, bbg, standort, signatur_g, signatur_a, titel, stuecktitel,
        umfang, f4243, f4256, f4241, f4105_9, f4105_g, ausleihcode, sig_komm, f4801_a, bibliothek,
        einrichtung, exemplar, wert, jahr, row_no, signatur, digi, whitelist, opening_angle,
        restoration_hours, restaurierung, remark
    FROM (
        SELECT format('abzug/{0}/{0}-{1}.csv', stamp, collection) AS file_path, * FROM extracts
        UNION ALL BY NAME
        SELECT format('abzug/{}.csv', collection) AS file_path, * FROM extracts WHERE is_latest
        UNION ALL BY NAME
        SELECT unnest(['listen_out/', 'listen_out/24-04-08/']) || collection || '.csv' AS file_path, *
        FROM reconcile_list SEMI JOIN delivered USING (collection)
    )
)
SELECT file_path,
    row_number() OVER (
        PARTITION BY file_path
        ORDER BY position, idn NULLS FIRST, akz NULLS FIRST, bbg NULLS FIRST, standort NULLS FIRST,
            signatur_g NULLS FIRST, signatur_a NULLS FIRST, titel NULLS FIRST,
            stuecktitel NULLS FIRST, umfang NULLS FIRST, f4243 NULLS FIRST, f4256 NULLS FIRST,
            f4241 NULLS FIRST, f4105_9 NULLS FIRST, f4105_g NULLS FIRST, ausleihcode NULLS FIRST,
            sig_komm NULLS FIRST, f4801_a NULLS FIRST, bibliothek NULLS FIRST,
            einrichtung NULLS FIRST, exemplar NULLS FIRST, wert NULLS FIRST, jahr NULLS FIRST,
            row_no NULLS FIRST, signatur NULLS FIRST
    ) AS place,
    * EXCLUDE (file_path, position)
FROM filed
