-- uses: latest, stored_subfields, load_blocklist
WITH targets AS (
    SELECT idn, trim(unnest(regexp_split_to_array(concat(f4256, ',', f4243), '[|,]')), ' ') AS target
    FROM latest
)
SELECT idn, string_agg(DISTINCT target, '|' ORDER BY target) AS online_ids,
    (SELECT count(DISTINCT (einrichtung, exemplar)) FROM latest WHERE idn = targets.idn) AS copy_count
FROM targets
WHERE target <> '' AND idn NOT IN (SELECT idn FROM load_blocklist) AND target IN (
    SELECT idn FROM stored_subfields WHERE tag = '002@' AND code = '0' AND value LIKE 'O%'
)
GROUP BY idn
