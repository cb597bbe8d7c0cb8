SELECT claim_id, customer_id,
  sha256('demo-salt' || nullif(cpf, '')) AS cpf_token,
  sha256('demo-salt' || nullif(pps, '')) AS pps_token,
  sha256('demo-salt' || nullif(email, '')) AS email_token
FROM treaty_claims
