WITH candidates AS (
  SELECT *, unnest(generate_series(valid_from::DATE, DATE '2025-12-31', INTERVAL 1 DAY))::DATE AS day
  FROM customer_dim
), ruling AS (
  SELECT customer_id, day, residency_cd
  FROM candidates
  WHERE valid_from <= day::TIMESTAMPTZ AND (valid_to IS NULL OR day::TIMESTAMPTZ < valid_to)
  QUALIFY row_number() OVER (PARTITION BY customer_id, day
                             ORDER BY valid_from DESC, customer_sk DESC) = 1
)
SELECT customer_id, year(day)::INTEGER AS tax_year, residency_cd, count(*)::INTEGER AS days,
  min(day) AS first_day, max(day) AS last_day
FROM ruling
GROUP BY ALL
