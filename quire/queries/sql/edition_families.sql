-- uses: links
WITH RECURSIVE edges AS (
    SELECT DISTINCT unnest([idn, target]) AS one, unnest([target, idn]) AS other
    FROM links WHERE tag IN ('039D', '039I') AND idn <> target
), reach AS (
    SELECT DISTINCT one AS idn, one AS origin FROM edges
    UNION
    SELECT other, origin FROM reach JOIN edges ON one = idn WHERE origin < other
)
SELECT idn, min(origin) AS family_idn, count(*) OVER (PARTITION BY min(origin)) AS family_size,
    idn IN (SELECT idn FROM catalog_records) AS has_record
FROM reach GROUP BY idn
