-- uses: kyc_submissions
SELECT customer_id, kyc_status, verification_level, residency_cd, cpf_token,
  min(ingestion_timestamp) OVER (PARTITION BY customer_id) AS first_seen,
  ingestion_timestamp AS last_seen
FROM kyc_submissions
QUALIFY row_number() OVER (
  PARTITION BY customer_id
  ORDER BY ingestion_timestamp DESC, kyc_status DESC NULLS LAST,
    verification_level DESC NULLS LAST, residency_cd DESC NULLS LAST, cpf_token DESC NULLS LAST) = 1
