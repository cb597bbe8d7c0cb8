SELECT date_sk, count(*) AS row_count, count(DISTINCT customer_sk) AS customers,
  min(customer_sk) AS min_customer_sk, max(customer_sk) AS max_customer_sk,
  sum(amount_eur)::DECIMAL(25, 2) AS total_amount_eur,
  sum(amount_brl)::DECIMAL(25, 2) AS total_amount_brl,
  min(ingestion_timestamp) AS first_ingestion, max(ingestion_timestamp) AS last_ingestion
FROM transaction_fact
GROUP BY date_sk
