SELECT *, CASE
    WHEN signatur_a <> '' AND signatur_a IN (SELECT signatur FROM restoration_list) THEN 'ja'
END AS restaurierung
FROM valuation_sheet
