-- uses: copies=latest, matches=migration_pairs, refreshed_lists
SELECT * FROM refreshed_lists
