SELECT transaction_sk, subject_key, residency_cd, ingestion_timestamp::DATE AS transaction_date,
  amount_eur, origin_country, destination_country, fraud_score
FROM transaction_fact
LEFT JOIN (SELECT *, min(customer_sk) OVER (PARTITION BY customer_id) AS subject_key
           FROM customer_dim) USING (customer_sk)
