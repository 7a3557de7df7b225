-- uses: latest, page_counts
SELECT latest.*, normpages FROM latest LEFT JOIN page_counts USING (umfang)
