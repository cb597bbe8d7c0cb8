SELECT ingestion_timestamp::DATE AS transaction_date, origin_country,
  count(*) AS total_transactions,
  count(*) FILTER (fraud_score > 0.8) AS high_risk_count,
  (20000 * high_risk_count + count(*)) // (2 * count(*)) / 100 AS fraud_rate_pct
FROM transaction_fact
WHERE ingestion_timestamp >= TIMESTAMPTZ '2025-12-01 00:00:00+00'
GROUP BY 1, 2
