-- Percentages are rounded in whole numbers: (2 * scale * part + whole) // (2 * whole).
SELECT ingestion_timestamp::DATE AS transaction_date, origin_country, destination_country,
  count(*) AS total_transactions,
  count(DISTINCT customer_sk) AS unique_customers,
  count(*) FILTER (fraud_score > 0.8) AS high_risk_count,
  (20000 * high_risk_count + count(*)) // (2 * count(*)) / 100 AS fraud_rate_pct,
  sum(amount_eur)::DECIMAL(25, 2) AS total_volume_eur,
  coalesce(sum(amount_eur) FILTER (fraud_score > 0.8), 0)::DECIMAL(25, 2) AS flagged_volume_eur,
  coalesce(round(try_cast(avg(fraud_score) AS DECIMAL(30, 12)), 3), avg(fraud_score))
    AS avg_fraud_score,
  round(avg(processing_latency_ms)) AS avg_latency_ms,
  (20000 * count(*) FILTER (kyc_verified) + count(*)) // (2 * count(*)) / 100 AS kyc_verified_pct
FROM transaction_fact
WHERE ingestion_timestamp >= TIMESTAMPTZ '2025-12-01 00:00:00+00'
GROUP BY 1, 2, 3
HAVING count(*) >= 10
