-- The field lines of the copy text with their subfields, record and institution.
WITH parsed AS (
    SELECT line_no, collection, line[:4] AS tag,
        nullif(regexp_extract(line, '^..../([0-9]+)', 1), '') AS occurrence,
        [
            {'code': piece[1], 'value': regexp_replace(piece[2:], '^[[:space:]]+|[[:space:]]+$', '', 'g')}
            FOR piece IN string_split(line, '$')[2:]
        ].list_filter(lambda s: s.value <> '') AS subfields
    FROM copy_lines WHERE regexp_matches(line, '^[012][0-9]{2}[A-Z@](/[0-9]+)? \$')
), placed AS (
    SELECT *, max(line_no) FILTER (tag = '003@') OVER earlier AS record_line,
        max(line_no) FILTER (tag = '101@') OVER earlier AS institution_line
    FROM parsed WINDOW earlier AS (PARTITION BY collection ORDER BY line_no)
)
SELECT placed.* EXCLUDE (institution_line),
    [s.value FOR s IN opening.subfields IF s.code = '0'][1] AS idn,
    [s.value FOR s IN institution.subfields IF s.code = 'a'][1] AS einrichtung
FROM placed
JOIN parsed opening ON opening.line_no = record_line
LEFT JOIN parsed institution
    ON institution.line_no = CASE WHEN institution_line > record_line THEN institution_line END
WHERE idn IS NOT NULL AND placed.tag NOT IN ('003@', '101@')
