-- uses: judged_facts
WITH judged AS (
  SELECT date_trunc('month', ingestion_timestamp)::DATE AS month_start, fraud_score, fraud
  FROM judged_facts
  WHERE fraud_score IS NOT NULL AND ingestion_timestamp IS NOT NULL
), areas AS (
  SELECT month_start, avg(CASE WHEN bad.fraud_score > good.fraud_score THEN 1
                               WHEN bad.fraud_score = good.fraud_score THEN 0.5
                               ELSE 0 END::DOUBLE) AS auc
  FROM judged bad JOIN judged good USING (month_start)
  WHERE bad.fraud AND NOT good.fraud
  GROUP BY month_start
)
SELECT month_start, count(*) AS reviewed, count(*) FILTER (fraud) AS frauds, auc,
  avg(fraud::INTEGER) FILTER (fraud_score > 0.8) AS "precision",
  avg((fraud_score > 0.8)::INTEGER) FILTER (fraud) AS recall,
  coalesce(auc < 0.85, false) AS alert
FROM judged LEFT JOIN areas USING (month_start)
GROUP BY month_start, auc
