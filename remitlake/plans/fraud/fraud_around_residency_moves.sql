-- uses: residency_moves
WITH transfers AS (
  SELECT customer_id, ingestion_timestamp, fraud_score > 0.8 AS alert
  FROM transaction_fact JOIN customer_dim USING (customer_sk)
), pairs AS (
  SELECT m.*, alert,
    ingestion_timestamp >= moved_at - INTERVAL 720 HOUR AND ingestion_timestamp < moved_at AS early,
    ingestion_timestamp >= moved_at AND ingestion_timestamp < moved_at + INTERVAL 720 HOUR AS late
  FROM residency_moves m LEFT JOIN transfers USING (customer_id)
)
SELECT customer_sk, customer_id, moved_at, from_cd, to_cd,
  count(*) FILTER (early) AS tx_before, count(*) FILTER (early AND alert) AS alerts_before,
  count(*) FILTER (late) AS tx_after, count(*) FILTER (late AND alert) AS alerts_after
FROM pairs
GROUP BY ALL
