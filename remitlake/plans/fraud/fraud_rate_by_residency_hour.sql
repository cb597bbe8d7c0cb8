SELECT residency_cd, hour(ingestion_timestamp)::INTEGER AS hour_of_day,
  count(*) AS total_transactions,
  count(*) FILTER (fraud_score >= 0.8) AS flagged_transactions,
  flagged_transactions / total_transactions AS fraud_rate
FROM transaction_fact JOIN date_dim USING (date_sk) JOIN customer_dim USING (customer_sk)
WHERE calendar_date = DATE '2025-12-31'
GROUP BY 1, 2
