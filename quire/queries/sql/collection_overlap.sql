-- uses: latest
WITH titles AS (
    SELECT collection, idn, list(DISTINCT (einrichtung, exemplar)) AS copies FROM latest GROUP BY ALL
)
SELECT a.collection AS collection_a, b.collection AS collection_b, count(*) AS shared_titles,
    sum(len(list_intersect(a.copies, b.copies)))::BIGINT AS shared_copies
FROM titles a JOIN titles b ON a.idn = b.idn AND a.collection < b.collection GROUP BY ALL
