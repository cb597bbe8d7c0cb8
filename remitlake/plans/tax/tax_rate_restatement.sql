-- uses: announced_rates
SELECT tax_period_sk, country_cd, effective_date, rate_pct AS old_rate, new_rate,
  count(transaction_sk) AS transactions,
  coalesce(sum(f.amount_eur), 0)::DECIMAL(25, 2) AS amount_eur,
  (coalesce(sum(f.amount_eur), 0)::DECIMAL(25, 2) * (new_rate - rate_pct))::DECIMAL(32, 6)
    AS tax_change_eur
FROM taxrate_dim
JOIN announced_rates USING (country_cd, effective_date)
LEFT JOIN transaction_fact f USING (tax_period_sk)
WHERE rate_pct IS DISTINCT FROM new_rate
GROUP BY tax_period_sk, country_cd, effective_date, rate_pct, new_rate
