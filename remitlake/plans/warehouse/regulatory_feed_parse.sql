-- uses: bulletin_entries
SELECT * EXCLUDE (received_at) FROM bulletin_entries
