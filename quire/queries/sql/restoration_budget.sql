-- uses: list_rows
WITH amounts AS (
    SELECT akz, idn, max(replace(replace(wert, ' EUR', ''), ',', '.')::DECIMAL(11, 2)) AS amount
    FROM valuation_sheet WHERE regexp_full_match(wert, '[0-9]{1,9}(,[0-9]{2})?( EUR)?') GROUP BY ALL
)
SELECT collection, count(*) AS book_count, sum(hours) AS hours,
    count(*) - count(amount) AS unvalued_books, coalesce(sum(amount), 0)::DECIMAL(24, 2) AS total_value
FROM list_rows LEFT JOIN amounts USING (akz, idn) WHERE hours > 0 GROUP BY collection
