-- uses: field_lines
WITH wanted(tag, code, name) AS (
    VALUES ('209A', 'f', 'standort'), ('209A', 'g', 'signatur_g'), ('209A', 'd', 'ausleihcode'),
        ('209A', 'a', 'signatur_a'), ('209A', 'c', 'sig_komm'), ('209C', 'a', 'akz'),
        ('237A', 'a', 'f4801_a'), ('237A', 'k', 'f4801_k'), ('247C', '9', 'bibliothek'),
        ('220C', 'w', 'wert')
), cells AS (
    SELECT record_line, collection, idn, einrichtung, occurrence AS exemplar, name,
        trim(string_agg(
            coalesce(array_to_string([s.value FOR s IN subfields IF s.code = wanted.code], '; '), ''),
            '; ' ORDER BY line_no DESC
        ), '; ') AS cell
    FROM field_lines JOIN wanted USING (tag)
    WHERE occurrence IS NOT NULL AND NOT (
        tag = '209A'
        AND len([s FOR s IN subfields IF s.code = 'x' AND regexp_full_match(s.value, '0[1-8]')]) > 0
    )
    GROUP BY ALL
)
PIVOT cells ON name IN (
    'standort', 'signatur_g', 'ausleihcode', 'signatur_a', 'sig_komm', 'akz', 'f4801_a', 'f4801_k',
    'bibliothek', 'wert'
) USING first(cell)
