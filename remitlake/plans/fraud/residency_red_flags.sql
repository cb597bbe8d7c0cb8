-- uses: period_activity
SELECT customer_sk, customer_id, residency_cd, tx_count, high_risk_tx_count, fraud_tx_pct,
  investigation_notes
FROM period_activity
WHERE investigation_notes <> 'Normal pattern'
