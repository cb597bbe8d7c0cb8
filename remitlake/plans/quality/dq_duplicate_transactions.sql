SELECT transaction_id, count(*) AS copies, kept_sk,
  (sum(amount_eur) FILTER (transaction_sk <> kept_sk))::DECIMAL(25, 2) AS excess_eur,
  count(DISTINCT (customer_sk, amount_eur, ingestion_timestamp)) > 1 AS conflicting
FROM (SELECT *, min(transaction_sk) OVER (PARTITION BY transaction_id) AS kept_sk
      FROM transaction_fact)
GROUP BY transaction_id, kept_sk
HAVING copies > 1
