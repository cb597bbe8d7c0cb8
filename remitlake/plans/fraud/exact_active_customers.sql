-- The true figures that active_customers_rolling estimates.
WITH days AS (
  SELECT DISTINCT ingestion_timestamp::DATE AS activity_date, origin_country, destination_country
  FROM transaction_fact
)
SELECT d.*, count(*) AS transactions_30d, count(DISTINCT customer_sk) AS active_customers_30d
FROM days d JOIN transaction_fact f
  ON f.origin_country IS NOT DISTINCT FROM d.origin_country
  AND f.destination_country IS NOT DISTINCT FROM d.destination_country
  AND f.ingestion_timestamp::DATE BETWEEN activity_date - 29 AND activity_date
GROUP BY ALL
