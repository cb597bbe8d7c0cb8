WITH daily AS (
  SELECT ingestion_timestamp::DATE AS day, count(*) AS n, sum(amount_eur) AS eur,
    count(*) FILTER (fraud_score > 0.8) AS alerts
  FROM transaction_fact GROUP BY 1
), baseline_days AS (
  SELECT w.*, day - age::INTEGER AS earlier
  FROM daily w, range(1, 29) ages(age)
  WHERE isodow(day) >= 6 AND isodow(earlier) <= 5
)
SELECT w.day AS spike_date, w.n AS transactions, w.eur::DECIMAL(25, 2) AS volume_eur,
  w.alerts / w.n AS alert_rate,
  avg(coalesce(b.n, 0)) AS baseline_mean,
  sum(b.alerts) / sum(b.n) AS baseline_alert_rate,
  (w.n - baseline_mean) / nullif(stddev_samp(coalesce(b.n, 0)), 0) AS z_score,
  coalesce(z_score > 3, false) AS is_spike
FROM baseline_days w LEFT JOIN daily b ON b.day = w.earlier
GROUP BY w.day, w.n, w.eur, w.alerts
