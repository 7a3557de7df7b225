-- uses: subfields=held_subfields, routes, load_blocklist
SELECT collection, count(*) AS line_count, count(DISTINCT idn) AS title_count,
    count(DISTINCT idn) FILTER (idn IN (SELECT idn FROM load_blocklist)) AS blocked_titles
FROM routes GROUP BY collection
