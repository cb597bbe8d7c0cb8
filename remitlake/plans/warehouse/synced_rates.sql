-- The result of regulatory_rate_sync, with null in place of the keys of inserted rows.
-- uses: announced_rates
SELECT tax_period_sk, country_cd, effective_date, coalesce(new_rate, t.rate_pct) AS rate_pct,
  CASE WHEN tax_period_sk IS NULL THEN 'INSERTED'
       WHEN new_rate IS NULL OR new_rate = t.rate_pct THEN 'KEPT' ELSE 'UPDATED' END AS action
FROM taxrate_dim t FULL JOIN announced_rates USING (country_cd, effective_date)
