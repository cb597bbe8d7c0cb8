SELECT time_bucket(INTERVAL 5 MINUTE, ingestion_timestamp) AS window_start, origin_country,
  count(*) AS transactions, count(*) FILTER (fraud_score > 0.8) AS alerts,
  alerts / transactions AS fraud_rate,
  coalesce(sum(amount_eur) FILTER (fraud_score > 0.8), 0)::DECIMAL(25, 2) AS flagged_eur
FROM transaction_fact
WHERE ingestion_timestamp IS NOT NULL
GROUP BY 1, 2
