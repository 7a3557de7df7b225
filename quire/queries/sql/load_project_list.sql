-- uses: list_rows
SELECT row_no, collection, akz, idn, signatur, remark, whitelist IS NOT NULL AS whitelisted, angle, hours
FROM list_rows
