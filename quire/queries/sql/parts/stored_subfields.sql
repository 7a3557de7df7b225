-- One row per subfield of the catalogue, and one with a null sub_pos for a field without any.
WITH fields AS (
    SELECT idn, unnest(fields) AS field, generate_subscripts(fields, 1) - 1 AS pos FROM catalog_records
), subfields AS (
    SELECT idn, pos, unnest(field.subfields) AS subfield,
        generate_subscripts(field.subfields, 1) - 1 AS sub_pos
    FROM fields
)
SELECT idn AS record, idn, pos, sub_pos, field.tag AS tag, field.occurrence AS occurrence,
    subfield.code AS code, subfield.value AS value, nfc_normalize(subfield.value) AS nfc
FROM fields LEFT JOIN subfields USING (idn, pos)
