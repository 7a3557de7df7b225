SELECT regexp_replace(split_part(line, '#', 1), '^[[:space:]]+|[[:space:]]+$', '', 'g') AS idn,
    min(line_no) AS first_line, count(*) AS mentions
FROM blocklist_lines WHERE idn <> '' GROUP BY idn
