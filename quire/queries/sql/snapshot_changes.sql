-- uses: daily_states, dates
WITH dated AS (FROM daily_states JOIN dates USING (collection, snapshot_date)), compared AS (
    SELECT coalesce(n.collection, o.collection) AS collection, coalesce(n.idn, o.idn) AS idn,
        coalesce(n.einrichtung, o.einrichtung) AS einrichtung,
        coalesce(n.exemplar, o.exemplar) AS exemplar,
        coalesce(n.snapshot_date, o.next_date) AS snapshot_date,
        coalesce(n.previous_date, o.snapshot_date) AS previous_date,
        CASE WHEN o.idn IS NULL THEN 'added' WHEN n.idn IS NULL THEN 'removed' ELSE 'changed' END
            AS change_type,
        CASE WHEN change_type = 'changed' THEN concat_ws(',',
            CASE WHEN o.signatur_a IS DISTINCT FROM n.signatur_a THEN 'signatur_a' END,
            CASE WHEN o.standort IS DISTINCT FROM n.standort THEN 'standort' END,
            CASE WHEN o.ausleihcode IS DISTINCT FROM n.ausleihcode THEN 'ausleihcode' END,
            CASE WHEN o.wert IS DISTINCT FROM n.wert THEN 'wert' END
        ) END AS changed_columns,
        o.signatur_a AS old_signatur_a, n.signatur_a AS new_signatur_a
    FROM (FROM dated WHERE next_date IS NOT NULL) o
    FULL JOIN (FROM dated WHERE previous_date IS NOT NULL) n
        ON o.collection = n.collection AND o.idn = n.idn AND o.exemplar = n.exemplar
        AND o.einrichtung IS NOT DISTINCT FROM n.einrichtung AND o.next_date = n.snapshot_date
)
SELECT * FROM compared WHERE changed_columns IS DISTINCT FROM ''
