-- Percentages are rounded in whole numbers: (2 * scale * part + whole) // (2 * whole).
WITH alerting AS (
  SELECT customer_sk, cpf_token, current_residency_cd, count(*) AS total_tx,
    count(*) FILTER (fraud_score > 0.8) AS fraud_alerts,
    sum(amount_eur)::DECIMAL(25, 2) AS lifetime_volume_eur
  FROM transaction_fact JOIN customer_dim USING (customer_sk)
  WHERE valid_to IS NULL
  GROUP BY ALL
  HAVING fraud_alerts > 0
), ranked AS (
  SELECT row_number() OVER (ORDER BY fraud_alerts DESC, customer_sk) AS customer_rank, *,
    sum(fraud_alerts) OVER (ORDER BY fraud_alerts DESC) AS so_far,
    (SELECT sum(fraud_alerts) FROM alerting) AS alerts,
    (SELECT count(*) FROM alerting) AS versions,
    (lifetime_volume_eur * 100)::HUGEINT AS cents
  FROM alerting
)
SELECT * EXCLUDE (so_far, alerts, versions, cents),
  (20000 * fraud_alerts + alerts) // (2 * alerts) / 100 AS pct_of_total_alerts,
  (20000 * so_far + alerts) // (2 * alerts) / 100 AS cumulative_pct,
  (2000 * customer_rank + versions) // (2 * versions) / 10 AS customer_percentile,
  ((sign(cents) * ((2 * abs(cents) + fraud_alerts) // (2 * fraud_alerts)))::BIGINT
    * 0.01)::DECIMAL(25, 2) AS eur_value_per_alert,
  if(5 * so_far <= 4 * alerts, 'TOP 20% (High Priority)', 'Lower Priority') AS intervention_priority
FROM ranked
WHERE customer_rank <= 100
