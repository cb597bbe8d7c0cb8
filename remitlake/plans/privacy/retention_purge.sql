WITH facts AS (
  SELECT *, coalesce(ingestion_timestamp::DATE < DATE '2018-12-31', false) AS expired
  FROM transaction_fact
), records(table_name, record_year, expired) AS (
  SELECT 'transaction_fact', year(ingestion_timestamp), expired FROM facts
  UNION ALL
  SELECT 'customer_dim', year(valid_to), coalesce(valid_to::DATE < DATE '2023-12-31', false)
  FROM customer_dim
  UNION ALL
  SELECT 'taxrate_dim', year(effective_date), effective_date < DATE '2018-12-31'
    AND tax_period_sk NOT IN (SELECT tax_period_sk FROM facts WHERE NOT expired)
  FROM taxrate_dim
)
SELECT table_name, record_year::INTEGER AS record_year,
  count(*) FILTER (expired) AS rows_purged, count(*) FILTER (NOT expired) AS rows_kept
FROM records
GROUP BY 1, 2
