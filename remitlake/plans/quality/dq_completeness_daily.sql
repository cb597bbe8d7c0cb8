SELECT count(*) AS transaction_count, count(*) / 55000 AS completeness_ratio,
  completeness_ratio > 0.98 AS passes_check
FROM transaction_fact JOIN date_dim USING (date_sk)
WHERE calendar_date = DATE '2025-12-31'
