-- uses: checked_lines
-- The subfields of the valid lines, as written.
WITH fields AS (
    SELECT line_no, idn, unnest(pieces) AS field, generate_subscripts(pieces, 1) - 1 AS pos
    FROM (SELECT *, string_split(record, chr(30))[:-2] AS pieces FROM checked_lines WHERE reason IS NULL)
), subfields AS (
    SELECT line_no, idn, pos, pieces[1] AS head, unnest(pieces[2:]) AS subfield,
        generate_subscripts(pieces[2:], 1) - 1 AS sub_pos
    FROM (SELECT *, string_split(field, chr(31)) AS pieces FROM fields)
)
SELECT line_no, pos::INT AS pos, sub_pos::INT AS sub_pos, idn, head[:4] AS tag,
    nullif(trim(head[6:]), '') AS occurrence, subfield[1] AS code, subfield[2:] AS value
FROM subfields
