SELECT customer_sk,
  time_bucket(INTERVAL 5 MINUTE, ingestion_timestamp) - to_minutes(5 * step) AS window_start,
  window_start + INTERVAL 1 HOUR AS window_end,
  count(*) AS tx_count, sum(amount_eur)::DECIMAL(25, 2) AS amount_eur
FROM transaction_fact, range(12) steps(step)
WHERE ingestion_timestamp IS NOT NULL
GROUP BY 1, 2
HAVING count(*) > 10
