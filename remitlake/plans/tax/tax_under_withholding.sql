SELECT transaction_sk, c.customer_id,
  round(amount_eur::DECIMAL(25, 2) * rate_pct, 2)::DECIMAL(16, 2) AS due_eur,
  (due_eur - coalesce(tax_withheld_eur, 0))::DECIMAL(17, 2) AS shortfall_eur,
  EXISTS (SELECT 1 FROM treaty_claims t
          WHERE t.customer_id = c.customer_id AND t.country_cd = r.country_cd
            AND t.tax_year = year(r.effective_date)) AS has_claim
FROM transaction_fact
JOIN taxrate_dim r USING (tax_period_sk)
LEFT JOIN customer_dim c USING (customer_sk)
WHERE amount_eur > 0 AND shortfall_eur > 0.01
