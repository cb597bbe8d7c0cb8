-- uses: customer_velocity_history
SELECT transaction_sk, transaction_id, customer_sk, cpf_token, current_residency_cd, amount_eur,
  fraud_score, fraud_reason, tx_count_last_hour,
  CASE WHEN fraud_score > 0.95 THEN 'CRITICAL'
       WHEN fraud_score > 0.9 THEN 'HIGH' ELSE 'ELEVATED' END AS risk_level,
  velocity_flag,
  if(amount_eur > 10000, 'LARGE_AMOUNT', 'STANDARD') AS amount_flag,
  ingestion_timestamp
FROM transaction_fact
JOIN customer_velocity_history USING (transaction_sk, customer_sk)
JOIN customer_dim USING (customer_sk)
WHERE fraud_score > 0.8 AND ingestion_timestamp::DATE = DATE '2025-12-31' AND valid_to IS NULL
ORDER BY fraud_score DESC, ingestion_timestamp DESC, transaction_sk
LIMIT 100
