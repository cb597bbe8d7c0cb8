WITH binned AS (
  SELECT date_trunc('month', ingestion_timestamp)::DATE AS month_start,
    unnest(['amount_eur', 'fraud_score', 'hour_of_day', 'origin_country']) AS feature,
    unnest([list_transform([100, 500, 1000, 5000, 10000], lambda cut: amount_eur > cut)::VARCHAR,
            list_transform([0.2, 0.4, 0.6, 0.8], lambda cut: fraud_score > cut)::VARCHAR,
            hour(ingestion_timestamp)::VARCHAR, origin_country]) AS bin
  FROM transaction_fact
  WHERE ingestion_timestamp IS NOT NULL
), counts AS (
  SELECT feature, month_start, bin, count(*) FILTER (own) AS n, count(*) FILTER (NOT own) AS m
  FROM (SELECT *, true AS own FROM binned
        UNION ALL
        SELECT (month_start + INTERVAL 1 MONTH)::DATE, feature, bin, false FROM binned)
  GROUP BY ALL
), shares AS (
  SELECT *, (n + 0.5)::DOUBLE / (sum(n) OVER w + 0.5 * count(*) OVER w) AS a,
    (m + 0.5)::DOUBLE / (sum(m) OVER w + 0.5 * count(*) OVER w) AS b
  FROM counts
  WINDOW w AS (PARTITION BY feature, month_start)
)
SELECT feature, month_start, sum(n)::BIGINT AS row_count, count(*)::INTEGER AS bins,
  sum((a - b) * ln(a / b)) AS psi
FROM shares
GROUP BY 1, 2
HAVING sum(n) > 0 AND sum(m) > 0
