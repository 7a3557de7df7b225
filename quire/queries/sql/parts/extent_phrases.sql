-- Whole extent statements without corrected numbers, and with ranges as their lengths.
WITH corrected AS (
    SELECT DISTINCT umfang, '\[?([0-9]+)\]? ?- ?\[?([0-9]+)\]?' AS span,
        regexp_replace(umfang, '[0-9ivxdclmIVXDCLM]+,? \[?(das heißt|i. ?e.)', '', 'g') AS rest
    FROM extract_rows WHERE NOT regexp_matches(umfang, '[0-9]{10}')
)
SELECT umfang, array_to_string([
    concat(piece, abs(
        regexp_extract_all(rest, span, 1)[i]::BIGINT - regexp_extract_all(rest, span, 2)[i]::BIGINT
    )) FOR piece, i IN string_split(regexp_replace(rest, span, chr(1), 'g'), chr(1))
], '') AS phrase
FROM corrected
