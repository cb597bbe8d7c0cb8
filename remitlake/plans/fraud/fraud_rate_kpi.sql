SELECT count(*) AS total_transactions,
  count(*) FILTER (fraud_score > 0.8) AS alerts,
  count(*) - count(fraud_score) AS unscored,
  alerts / nullif(total_transactions, 0) AS fraud_rate
FROM transaction_fact
