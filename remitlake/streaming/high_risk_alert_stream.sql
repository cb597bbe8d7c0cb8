-- uses: accepted_transfers, current_customers
SELECT transaction_id, event_time, customer_sk, cpf_token, current_residency_cd, amount_eur,
  fraud_score,
  CASE WHEN fraud_score > 0.95 THEN 'CRITICAL'
       WHEN fraud_score > 0.9 THEN 'HIGH' ELSE 'ELEVATED' END AS risk_level,
  if(amount_eur > 10000, 'LARGE_AMOUNT', 'STANDARD') AS amount_flag
FROM accepted_transfers LEFT JOIN current_customers USING (customer_id)
WHERE fraud_score > 0.8
