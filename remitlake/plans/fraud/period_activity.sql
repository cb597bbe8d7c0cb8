-- Each customer version with the transfers made while it was valid, and an investigator's note.
WITH periods AS (
  SELECT *, coalesce(valid_to, TIMESTAMPTZ '2025-12-31 23:00:00+00') AS period_end
  FROM customer_dim
), activity AS (
  SELECT p.customer_sk, customer_id, cpf_token, residency_cd,
    valid_from AS residency_start, valid_to AS residency_end,
    count(transaction_sk) AS tx_count,
    sum(amount_eur)::DECIMAL(25, 2) AS total_volume_eur,
    coalesce(round(try_cast(avg(fraud_score) AS DECIMAL(30, 12)), 3), avg(fraud_score))
      AS avg_fraud_score,
    count(*) FILTER (fraud_score > 0.8) AS high_risk_tx_count,
    (20000 * high_risk_tx_count + tx_count) // nullif(2 * tx_count, 0) / 100 AS fraud_tx_pct,
    min(ingestion_timestamp) AS first_tx_timestamp,
    max(ingestion_timestamp) AS last_tx_timestamp,
    (period_end::DATE - valid_from::DATE)::INTEGER AS residency_duration_days
  FROM periods p
  LEFT JOIN transaction_fact f
    ON f.customer_sk = p.customer_sk AND ingestion_timestamp BETWEEN valid_from AND period_end
  GROUP BY p.customer_sk, customer_id, cpf_token, residency_cd, valid_from, valid_to, period_end
)
SELECT *, CASE
  WHEN high_risk_tx_count > 0 AND tx_count <= 5 THEN 'Immediate fraud after onboarding'
  WHEN fraud_tx_pct > 30 THEN 'High fraud rate'
  WHEN residency_end IS NOT NULL AND tx_count = 0 THEN 'Residency change without transactions'
  ELSE 'Normal pattern' END AS investigation_notes
FROM activity
