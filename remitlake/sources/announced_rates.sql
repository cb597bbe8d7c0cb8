-- The rate announced last for each country and effective date.
-- uses: bulletin_entries
SELECT country_cd, effective_date, rate_pct AS new_rate
FROM bulletin_entries
WHERE status = 'OK'
QUALIFY row_number() OVER (PARTITION BY country_cd, effective_date
                           ORDER BY received_at DESC, feed_id DESC, entry_no DESC) = 1
