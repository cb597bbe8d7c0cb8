SELECT transaction_sk, if(fraud_score > 0.8, 1, 0) AS fraud_label, residency_cd,
  (ingestion_timestamp::DATE - valid_from::DATE)::INTEGER AS days_in_version,
  count(*) OVER history AS history_tx_count,
  count(*) FILTER (fraud_score > 0.8) OVER history AS history_fraud_count,
  coalesce(avg(fraud_score) OVER history, 0) AS history_avg_score,
  coalesce(max(fraud_score) OVER history, 0) AS history_max_score
FROM transaction_fact JOIN customer_dim USING (customer_sk)
WHERE ingestion_timestamp IS NOT NULL
-- Seven days and one microsecond.
WINDOW history AS (PARTITION BY customer_sk ORDER BY epoch_us(ingestion_timestamp)
                   RANGE BETWEEN UNBOUNDED PRECEDING AND 604800000001 PRECEDING)
