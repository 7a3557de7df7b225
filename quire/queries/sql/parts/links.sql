-- uses: stored_subfields
SELECT idn, tag, value AS target, pos, sub_pos FROM stored_subfields
WHERE tag IN ('036H', '039B', '039D', '039I') AND code = '9' AND value <> ''
