-- uses: routes
-- The title rows of the records in "subfields".
WITH cells AS (
    SELECT record, tag || code AS path, string_agg(nfc, '|' ORDER BY pos, sub_pos) AS cell
    FROM subfields WHERE value <> '' AND path IS NOT NULL GROUP BY record, path
), titles AS (SELECT record, map(list(path), list(cell)) AS c FROM cells GROUP BY record)
SELECT record, collection, idn, c['002@0'] AS bbg,
    CASE WHEN collection IN ('iv', 'schreibmeister') THEN c['011@a'] END AS jahr,
    c['021Aa'] AS tit_a, c['021Ad'] AS tit_d, c['021AY'] AS tit_y, c['034Da'] AS umfang,
    c['021Bl'] AS stuecktitel_l, c['021Ba'] AS stuecktitel_a, c['039I9'] AS f4256,
    c['039D9'] AS f4243, c['039B9'] AS f4241, c['036H9'] AS f4105_9, c['036Hg'] AS f4105_g
FROM routes JOIN titles USING (record)
