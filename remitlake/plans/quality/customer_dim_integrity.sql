WITH versions AS (
  SELECT *, lead(valid_from) OVER history AS next_valid_from,
    last_value(residency_cd) OVER history AS latest_residency_cd
  FROM customer_dim
  WINDOW history AS (PARTITION BY customer_id ORDER BY valid_from, customer_sk
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
), issues AS (
  SELECT *, 'EMPTY_RANGE' AS issue FROM versions WHERE valid_to <= valid_from
  UNION ALL
  SELECT *, 'OVERLAP' FROM versions WHERE coalesce(valid_to, 'infinity') > next_valid_from
  UNION ALL
  SELECT *, 'GAP' FROM versions WHERE valid_to < next_valid_from
  UNION ALL
  SELECT *, 'STALE_CURRENT' FROM versions
  WHERE current_residency_cd IS DISTINCT FROM latest_residency_cd
)
SELECT customer_sk, issue, customer_id, valid_from, valid_to, next_valid_from FROM issues
