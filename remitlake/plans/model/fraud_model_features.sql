WITH snapshot AS (
  SELECT *, ingestion_timestamp < TIMESTAMPTZ '2025-12-24 23:00:00+00' AS past
  FROM transaction_fact JOIN customer_dim USING (customer_sk)
  WHERE valid_to IS NULL
)
SELECT transaction_sk, if(fraud_score > 0.8, 1, 0) AS fraud_label, amount_eur, amount_brl, fx_rate,
  hour(ingestion_timestamp)::INTEGER AS hour_of_day,
  dayofweek(ingestion_timestamp)::INTEGER + 1 AS day_of_week,
  origin_country, destination_country,
  if(origin_country = destination_country, 1, 0) AS domestic_flag,
  current_residency_cd,
  (DATE '2025-12-31' - valid_from::DATE)::INTEGER AS days_since_residency_change,
  count(*) FILTER (past) OVER customer AS customer_historical_tx_count,
  coalesce(avg(fraud_score) FILTER (past) OVER customer, 0) AS customer_avg_fraud_score,
  count(*) FILTER (past AND fraud_score > 0.8) OVER customer AS customer_prior_fraud_count,
  kyc_verified, pci_compliant
FROM snapshot
WINDOW customer AS (PARTITION BY customer_sk)
QUALIFY ingestion_timestamp >= TIMESTAMPTZ '2025-10-02 00:00:00+00'
