WITH held(customer_id, id_type, id_token) AS (
  SELECT customer_id, 'CPF', cpf_token FROM customer_dim
  UNION
  SELECT customer_id, 'PPS', pps_token FROM customer_dim
  UNION
  SELECT customer_id, unnest(identifiers, recursive := true) FROM kyc_profiles
), subjects AS (
  SELECT customer_id, count(DISTINCT request_id) AS requests,
    min(requested_at) AS first_requested_at
  FROM erasure_requests JOIN held USING (id_type, id_token)
  GROUP BY customer_id
)
SELECT *,
  (SELECT count(*) FROM customer_dim t WHERE t.customer_id = s.customer_id) AS versions_deleted,
  (SELECT count(*) FROM kyc_profiles t WHERE t.customer_id = s.customer_id) AS profiles_deleted,
  (SELECT count(*) FROM treaty_claims t WHERE t.customer_id = s.customer_id) AS claims_deleted,
  (SELECT count(*) FROM transaction_fact JOIN customer_dim t USING (customer_sk)
   WHERE t.customer_id = s.customer_id) AS fact_rows_kept
FROM subjects s
