-- uses: matches=monthly_pairs, refreshed_lists
SELECT * EXCLUDE (jahr) FROM refreshed_lists
