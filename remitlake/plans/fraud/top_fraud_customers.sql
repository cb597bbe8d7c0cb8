SELECT customer_sk, residency_cd,
  count(*) AS total_transactions,
  count(*) FILTER (fraud_score >= 0.8) AS fraud_alerts,
  coalesce(round(try_cast(avg(fraud_score) AS DECIMAL(30, 12)), 4), avg(fraud_score))
    AS avg_fraud_score
FROM transaction_fact JOIN customer_dim USING (customer_sk)
GROUP BY ALL
ORDER BY fraud_alerts DESC, customer_sk
LIMIT 50
