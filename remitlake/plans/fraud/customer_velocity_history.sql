SELECT transaction_sk, customer_sk,
  count(*) OVER past_hour AS tx_count_last_hour,
  if(count(*) OVER past_hour > 10, 'VELOCITY_ANOMALY', 'NORMAL') AS velocity_flag,
  avg(fraud_score) OVER recent AS avg_fraud_score_30d
FROM transaction_fact
WHERE ingestion_timestamp IS NOT NULL
WINDOW past_hour AS (PARTITION BY customer_sk ORDER BY epoch_us(ingestion_timestamp)
                     RANGE 3600000000 PRECEDING),
       recent AS (PARTITION BY customer_sk ORDER BY ingestion_timestamp, transaction_sk
                  ROWS 30 PRECEDING EXCLUDE CURRENT ROW)
