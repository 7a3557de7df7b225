SELECT * FROM (
    SELECT row_no, collection, idn, bbg, tit_a, jahr AS jahr_text,
        CASE
            WHEN coalesce(jahr, '') = '' THEN 0
            WHEN regexp_full_match(jahr, '[0-9X]{1,9}') THEN replace(jahr, 'X', '0')::INT
        END AS jahr
    FROM title_rows
)
WHERE jahr <= 1785
