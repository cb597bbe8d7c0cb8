-- The versions whose residency differs from that of the version before, both being known.
SELECT customer_sk, customer_id, valid_from AS moved_at,
  lag(residency_cd) OVER (PARTITION BY customer_id ORDER BY valid_from, customer_sk) AS from_cd,
  residency_cd AS to_cd
FROM customer_dim
QUALIFY from_cd <> to_cd
