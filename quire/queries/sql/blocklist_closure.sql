-- uses: links, load_blocklist
WITH RECURSIVE walks AS (
    SELECT idn, [idn] AS visited FROM load_blocklist
    UNION
    SELECT l.idn, visited || [l.idn] FROM walks w JOIN links l ON l.target = w.idn
    WHERE tag IN ('036H', '039B') AND NOT list_contains(visited, l.idn)
)
SELECT idn, len(visited) - 1 AS distance, visited[1] AS blocked_by FROM walks
QUALIFY row_number() OVER (PARTITION BY idn ORDER BY len(visited), visited[1]) = 1
