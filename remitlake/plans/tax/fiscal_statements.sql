-- uses: facts_without_replays
WITH sent AS (
  SELECT customer_id, fiscal_year_ie AS tax_year, residency_cd AS country_cd, count(*) AS n,
    sum(amount_eur) AS eur, sum(amount_brl) AS brl,
    sum(tax_withheld_eur) AS tax_eur, sum(tax_withheld_brl) AS tax_brl
  FROM facts_without_replays JOIN customer_dim USING (customer_sk) JOIN date_dim USING (date_sk)
  GROUP BY ALL
), claimed AS (
  SELECT customer_id, tax_year, country_cd, count(*) AS filed, sum(claimed_eur) AS relief
  FROM treaty_claims GROUP BY ALL
)
SELECT customer_id, tax_year, country_cd, coalesce(n, 0) AS transfers,
  coalesce(eur, 0)::DECIMAL(25, 2) AS amount_eur,
  coalesce(brl, 0)::DECIMAL(25, 2) AS amount_brl,
  coalesce(tax_eur, 0)::DECIMAL(25, 2) AS withheld_eur,
  coalesce(tax_brl, 0)::DECIMAL(25, 2) AS withheld_brl,
  coalesce(filed, 0) AS claims,
  coalesce(relief, 0)::DECIMAL(25, 2) AS claimed_eur
FROM sent FULL JOIN claimed USING (customer_id, tax_year, country_cd)
WHERE tax_year IS NOT NULL AND country_cd IS NOT NULL
