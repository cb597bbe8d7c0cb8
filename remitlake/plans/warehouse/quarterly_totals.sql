-- What warehouse_daily_run reports of the lake it leaves, apart from which rows it loaded.
-- uses: fraud_model_features
SELECT fiscal_year_ie, quarter, residency_cd AS country,
  count(*) AS transactions,
  count(*) FILTER (transaction_sk IN (SELECT transaction_sk FROM fraud_model_features)) AS training_rows,
  count(DISTINCT customer_id) AS customers,
  coalesce(sum(amount_eur), 0) AS amount_eur,
  coalesce(sum(tax_withheld_eur), 0) AS withheld_eur,
  coalesce(sum(amount_eur::DECIMAL(25, 2) * rate_pct), 0) AS expected_tax
FROM transaction_fact
LEFT JOIN (SELECT DISTINCT ON (date_sk) * FROM date_dim ORDER BY calendar_date) USING (date_sk)
LEFT JOIN customer_dim USING (customer_sk)
LEFT JOIN taxrate_dim USING (tax_period_sk)
GROUP BY ALL
