-- uses: subject_erasure
WITH facts AS (
  SELECT *, coalesce(ingestion_timestamp::DATE < DATE '2018-12-31', false) AS expired
  FROM transaction_fact
), quoted_ids AS (
  -- Bytes as hex with a space after each, so that a match cannot start within a byte.
  SELECT regexp_replace(hex(encode('"' || customer_id || '"')), '..', '\0 ', 'g') AS bytes
  FROM subject_erasure
  WHERE NOT contains(customer_id, '"')
), payloads AS (
  SELECT regexp_replace(hex(payload), '..', '\0 ', 'g') AS bytes FROM kyc_messages
), records(table_name, erased, expired) AS (
  SELECT 'transaction_fact', false, expired FROM facts
  UNION ALL
  SELECT 'customer_dim', customer_id IN (SELECT customer_id FROM subject_erasure),
    coalesce(valid_to::DATE < DATE '2023-12-31', false)
  FROM customer_dim
  UNION ALL
  SELECT 'taxrate_dim', false, effective_date < DATE '2018-12-31'
    AND tax_period_sk NOT IN (SELECT tax_period_sk FROM facts WHERE NOT expired)
  FROM taxrate_dim
  UNION ALL
  SELECT 'kyc_profiles', customer_id IN (SELECT customer_id FROM subject_erasure), false FROM kyc_profiles
  UNION ALL
  SELECT 'treaty_claims', customer_id IN (SELECT customer_id FROM subject_erasure), false FROM treaty_claims
  UNION ALL
  SELECT 'kyc_messages', EXISTS (FROM quoted_ids q WHERE contains(p.bytes, q.bytes)), false FROM payloads p
)
SELECT table_name, count(*) AS rows_before,
  count(*) FILTER (erased) AS rows_erased,
  count(*) FILTER (expired AND NOT erased) AS rows_expired,
  count(*) FILTER (NOT expired AND NOT erased) AS rows_live,
  rows_live AS rows_in_storage
FROM records
GROUP BY table_name
