-- uses: candidates
SELECT collection, step::INT AS step, reasons[step] AS reason,
    count(*) FILTER (NOT passed[step]) AS failing,
    count(*) FILTER (list_position(passed, false) = step) AS removed,
    count(*) FILTER (NOT passed[step] AND len([p FOR p IN passed IF NOT p]) = 1) AS only_reason,
    count(*) FILTER (list_bool_and(passed[:step])) AS remaining
FROM (SELECT *, generate_subscripts(passed, 1) AS step FROM candidates)
WHERE collection IN ('böm', 'böink', 'ii', 'iii', 'iv') GROUP BY ALL
