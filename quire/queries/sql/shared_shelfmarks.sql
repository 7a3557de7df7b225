-- uses: latest_pages
SELECT collection, volume, count(*) AS work_count, count(*) FILTER (links = 0) AS unlinked_works,
    coalesce(sum(most), 0)::BIGINT AS pages
FROM (
    SELECT collection, rtrim(regexp_replace(signatur_a, '(?is)angeb.*', ''), ' (') AS volume, idn,
        count(nullif(f4105_9, '')) AS links, max(normpages) AS most
    FROM latest_pages GROUP BY ALL
)
WHERE volume <> '' GROUP BY collection, volume HAVING work_count > 1
