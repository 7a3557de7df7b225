-- uses: links
WITH RECURSIVE parents AS (
    SELECT idn, first(target ORDER BY tag, pos, sub_pos) AS parent_idn
    FROM links WHERE tag IN ('036H', '039B') GROUP BY idn
), walks AS (
    SELECT idn, parent_idn AS reached, [idn] AS visited FROM parents
    UNION ALL
    SELECT w.idn, p.parent_idn, visited || [reached]
    FROM walks w JOIN parents p ON p.idn = reached WHERE NOT list_contains(visited, reached)
)
SELECT idn, parent_idn, reached AS root_idn, len(visited) AS depth,
    CASE
        WHEN reached IS NULL THEN 'cycle'
        WHEN reached IN (SELECT idn FROM catalog_records) THEN 'found'
        ELSE 'missing'
    END AS root_status
FROM parents LEFT JOIN (FROM walks WHERE reached NOT IN (SELECT idn FROM parents)) USING (idn)
