-- uses: chosen=latest, ordered_extract
SELECT * EXCLUDE (position) REPLACE (
    CASE WHEN collection <> 'böink' THEN bibliothek END AS bibliothek,
    CASE WHEN collection IN ('iv', 'schreibmeister') THEN jahr END AS jahr
) FROM ordered_extract
