WITH reviewed AS (
  SELECT transaction_sk, min(reviewed_at) AS reviewed_at
  FROM fraud_reviews WHERE verdict IN ('FRAUD', 'LEGIT') GROUP BY 1
), alerts AS (
  SELECT CASE WHEN fraud_score > 0.95 THEN 'CRITICAL' WHEN fraud_score > 0.9 THEN 'HIGH'
              ELSE 'ELEVATED' END AS risk_level,
    amount_eur, ingestion_timestamp AS raised_at,
    CASE WHEN reviewed_at IS NOT NULL THEN greatest(reviewed_at, ingestion_timestamp) END AS decided_at
  FROM transaction_fact LEFT JOIN reviewed USING (transaction_sk)
  WHERE fraud_score > 0.8 AND ingestion_timestamp IS NOT NULL
), days AS (
  SELECT raised_at::DATE AS queue_date, risk_level FROM alerts
  UNION
  SELECT decided_at::DATE, risk_level FROM alerts WHERE decided_at IS NOT NULL
), states AS (
  SELECT *, raised_at::DATE <= queue_date AND coalesce(decided_at::DATE > queue_date, true) AS waiting
  FROM days JOIN alerts USING (risk_level)
)
SELECT queue_date, risk_level,
  count(*) FILTER (raised_at::DATE = queue_date) AS raised,
  count(*) FILTER (decided_at::DATE = queue_date) AS decided,
  count(*) FILTER (waiting) AS backlog,
  coalesce(sum(amount_eur) FILTER (waiting), 0)::DECIMAL(25, 2) AS backlog_eur,
  avg((epoch_us(decided_at) - epoch_us(raised_at)) / 3.6e9) FILTER (decided_at::DATE = queue_date)
    AS avg_wait_hours
FROM states
GROUP BY 1, 2
