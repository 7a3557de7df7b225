-- uses: stored_subfields
WITH by_field AS (
    SELECT idn,
        bool_or(tag = '017A' AND code = 'a' AND value LIKE 'yy%') AS prefix,
        bool_or(tag = '247C' AND code = '9' AND value = '009033645') AS equals,
        bool_or(tag = '209A' AND code = 'a' AND regexp_matches(value, '^II[[:space:]0-9]')) AS pattern,
        bool_or(tag IN ('039D', '039I') AND code = '9' AND value <> '') AS present,
        bool_or(tag = '209A' AND code = 'a' AND value LIKE 'III%')
            AND bool_or(code = 'x' AND value = '00') AS same_field
    FROM stored_subfields GROUP BY idn, pos
), by_record AS (SELECT idn, bool_or(COLUMNS(* EXCLUDE (idn))) FROM by_field GROUP BY idn),
searches AS (
    SELECT *, ("prefix" OR "equals") AND ("pattern" OR same_field) AND present AS combined FROM by_record
)
SELECT search_name, idn, len(fields)::INT AS field_count
FROM (UNPIVOT searches ON COLUMNS(* EXCLUDE (idn)) INTO NAME search_name VALUE found)
JOIN catalog_records USING (idn) WHERE found
