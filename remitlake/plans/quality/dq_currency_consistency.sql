WITH measures AS (
  SELECT transaction_sk, 'amount' AS measure, amount_eur AS eur, amount_brl AS stored_brl, fx_rate
  FROM transaction_fact
  UNION ALL
  SELECT transaction_sk, 'tax_withheld', tax_withheld_eur, tax_withheld_brl, fx_rate
  FROM transaction_fact
)
SELECT transaction_sk, measure, stored_brl,
  round(eur::DECIMAL(25, 2) * fx_rate, 2)::DECIMAL(20, 2) AS expected_brl,
  (stored_brl - expected_brl)::DECIMAL(21, 2) AS difference_brl
FROM measures
WHERE abs(difference_brl) > 0.01 OR (stored_brl IS NULL) <> (eur IS NULL)
