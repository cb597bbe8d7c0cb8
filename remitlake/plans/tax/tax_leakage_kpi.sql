SELECT date_sk,
  sum(tax_withheld_eur - amount_eur::DECIMAL(25, 2) * rate_pct)::DECIMAL(32, 6) AS tax_gap_eur,
  sum(amount_eur)::DECIMAL(25, 2) AS total_amount_eur,
  tax_gap_eur::DOUBLE / nullif(total_amount_eur, 0)::DOUBLE AS leakage_pct
FROM transaction_fact JOIN taxrate_dim USING (tax_period_sk)
GROUP BY ROLLUP (date_sk)
