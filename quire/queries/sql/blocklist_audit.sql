-- uses: load_blocklist, latest
SELECT idn, idn IN (SELECT idn FROM catalog_records) AS in_catalogue,
    (SELECT count(*) FROM latest WHERE idn = b.idn) AS extract_count,
    (SELECT count(DISTINCT collection) FROM latest WHERE idn = b.idn) AS collection_count,
    (SELECT count(*) FROM project_list WHERE idn = b.idn) AS list_count,
    (SELECT count(*) FROM project_list WHERE idn = b.idn AND whitelist <> '') AS whitelisted_count
FROM load_blocklist b
