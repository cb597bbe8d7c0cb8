WITH people AS (
  SELECT customer_id,
    first(residency_cd ORDER BY valid_from DESC, customer_sk DESC) AS residency_cd,
    count(*) FILTER (fraud_score > 0.8) AS own
  FROM customer_dim LEFT JOIN transaction_fact USING (customer_sk)
  GROUP BY customer_id
), ranked AS (
  SELECT *, row_number() OVER worst_first AS place, sum(own) OVER worst_first - own AS ahead,
    sum(own) OVER country AS country_alerts, count(*) OVER country AS country_size
  FROM people
  WINDOW country AS (PARTITION BY residency_cd),
         worst_first AS (PARTITION BY residency_cd ORDER BY own DESC, customer_id)
)
SELECT residency_cd, count(*) AS customers, sum(own)::BIGINT AS alerts,
  count(*) FILTER (5 * ahead < 4 * country_alerts) AS customers_for_80_pct,
  customers_for_80_pct / customers AS customer_share,
  sum(own) FILTER (place <= (country_size + 9) // 10) / nullif(alerts, 0) AS top_decile_alert_share
FROM ranked
GROUP BY residency_cd
