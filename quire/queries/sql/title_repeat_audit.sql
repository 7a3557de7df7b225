WITH folds AS (
    SELECT collection, idn, count(*) AS row_count, min(row_no) AS first_row,
        string_agg(coalesce(f4243, ''), ', ' ORDER BY row_no) AS folded_f4243,
        count(nullif(f4243, '')) = 0 AS false_link
    FROM title_rows GROUP BY collection, idn HAVING row_count > 1
)
SELECT row_no, collection, idn, row_count, row_no = first_row AS is_first, nullif(f4243, '') AS f4243,
    folded_f4243, false_link
FROM title_rows JOIN folds USING (collection, idn)
