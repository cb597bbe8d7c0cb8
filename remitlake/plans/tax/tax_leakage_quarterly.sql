SELECT fiscal_year_ie, quarter, residency_cd AS country,
  sum(tax_withheld_eur)::DECIMAL(25, 2) AS total_tax_withheld,
  sum(amount_eur::DECIMAL(25, 2) * rate_pct)::DECIMAL(31, 6) AS expected_tax,
  (expected_tax - total_tax_withheld)::DOUBLE / nullif(expected_tax, 0)::DOUBLE AS leakage_pct
FROM transaction_fact
JOIN customer_dim USING (customer_sk)
JOIN date_dim USING (date_sk)
JOIN taxrate_dim USING (tax_period_sk)
GROUP BY 1, 2, 3
