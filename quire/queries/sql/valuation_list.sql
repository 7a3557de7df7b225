-- uses: latest
SELECT nullif(r.akz, '') AS akz, nullif(r.idn, '') AS idn, r.signatur, e.collection,
    e.* EXCLUDE (akz, idn, collection, snapshot_date)
FROM restoration_list r LEFT JOIN latest e
    ON coalesce(r.akz, '') = coalesce(e.akz, '') AND coalesce(r.idn, '') = e.idn
