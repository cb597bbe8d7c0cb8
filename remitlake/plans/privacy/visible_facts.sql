-- Each viewer with each fact row that a live grant of theirs covers.
SELECT DISTINCT viewer, transaction_sk, customer_sk, c.residency_cd, f.channel, amount_eur,
  ingestion_timestamp
FROM transaction_fact f
LEFT JOIN customer_dim c USING (customer_sk)
JOIN access_grants g ON (g.residency_cd = '*' OR g.residency_cd = c.residency_cd)
  AND (g.channel = '*' OR g.channel = f.channel)
WHERE coalesce(expires_at, 'infinity') > TIMESTAMPTZ '2025-12-31 23:00:00+00'
