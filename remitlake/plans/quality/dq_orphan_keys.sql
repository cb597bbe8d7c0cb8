WITH orphans AS (
  SELECT 'customer_sk' AS key_column, customer_sk AS missing_key, amount_eur, ingestion_timestamp
  FROM transaction_fact ANTI JOIN customer_dim USING (customer_sk)
  UNION ALL
  SELECT 'date_sk', date_sk, amount_eur, ingestion_timestamp
  FROM transaction_fact ANTI JOIN date_dim USING (date_sk)
  UNION ALL
  SELECT 'tax_period_sk', tax_period_sk, amount_eur, ingestion_timestamp
  FROM transaction_fact ANTI JOIN taxrate_dim USING (tax_period_sk)
)
SELECT key_column, missing_key, count(*) AS row_count,
  sum(amount_eur)::DECIMAL(25, 2) AS amount_eur, min(ingestion_timestamp) AS first_seen
FROM orphans
GROUP BY 1, 2
