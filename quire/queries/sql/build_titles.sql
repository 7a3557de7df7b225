WITH cleaned AS (
    SELECT row_no, collection, idn, nullif(COLUMNS(* EXCLUDE (row_no, collection, idn)), '')
    FROM title_rows
), folds AS (
    SELECT min(row_no) AS row_no,
        string_agg(coalesce(f4243, ''), ', ' ORDER BY row_no) AS editions,
        string_agg(coalesce(stuecktitel_l, ''), ', ' ORDER BY row_no) AS numbers,
        string_agg(coalesce(stuecktitel_a, ''), ', ' ORDER BY row_no) AS volumes
    FROM cleaned GROUP BY collection, idn
)
SELECT collection, idn, bbg, jahr, left(coalesce(tit_y, concat(tit_a, ' : ', tit_d)), 150) AS titel,
    numbers || ' : ' || volumes AS stuecktitel, umfang, nullif(editions, '') AS f4243,
    f4256, f4241, f4105_9, f4105_g
FROM cleaned JOIN folds USING (row_no)
