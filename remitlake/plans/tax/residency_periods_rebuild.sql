WITH declared AS (
  SELECT customer_id, try_cast(stay.startDate AS DATE) AS period_start,
    first(stay.country ORDER BY ingestion_timestamp DESC, stay.country = 'IE' DESC) AS residency_cd
  FROM (SELECT customer_id, ingestion_timestamp, unnest(residency) AS stay FROM kyc_profiles)
  WHERE stay.country IN ('IE', 'BR') AND regexp_full_match(stay.startDate, '\d{4}-\d\d-\d\d')
    AND period_start >= DATE '0001-01-01'
  GROUP BY 1, 2
), starts AS (
  SELECT * FROM declared
  QUALIFY residency_cd IS DISTINCT FROM
    lag(residency_cd) OVER (PARTITION BY customer_id ORDER BY period_start)
)
SELECT customer_id, (row_number() OVER by_date)::INTEGER AS period_no, residency_cd, period_start,
  lead(period_start) OVER by_date AS period_end
FROM starts
WINDOW by_date AS (PARTITION BY customer_id ORDER BY period_start)
