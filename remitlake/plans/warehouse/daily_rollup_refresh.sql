SELECT ingestion_timestamp::DATE AS transaction_date, origin_country, destination_country,
  count(*) AS transactions, count(DISTINCT customer_sk) AS unique_customers,
  count(*) FILTER (fraud_score > 0.8) AS alerts, sum(amount_eur)::DECIMAL(25, 2) AS volume_eur,
  avg(processing_latency_ms) AS avg_latency_ms
FROM transaction_fact
GROUP BY ALL
