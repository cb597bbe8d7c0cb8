-- Each fact row with whether it breaks each expectation; null where one does not apply.
SELECT *, transaction_id IS NULL AS lacks_id,
  NOT (fraud_score >= 0 AND fraud_score <= 1) AS bad_score,
  amount_eur <= 0 AS bad_amount,
  customer_sk NOT IN (SELECT customer_sk FROM customer_dim) AS orphan
FROM transaction_fact
