-- The rows that transaction_fact_load appends, without their new keys but with their arrival.
-- uses: accepted_transfers
WITH with_customer AS (
  SELECT a.*, customer_sk, residency_cd
  FROM accepted_transfers a JOIN customer_dim USING (customer_id)
  WHERE valid_from <= event_time AND event_time < coalesce(valid_to, 'infinity')
    AND transaction_id NOT IN (SELECT transaction_id FROM transaction_fact)
  QUALIFY row_number() OVER (PARTITION BY transaction_id
                             ORDER BY valid_from DESC, customer_sk DESC) = 1
)
SELECT transaction_id, customer_sk, date_sk, tax_period_sk, amount_eur,
  round(amount_eur::DECIMAL(25, 2) * fx_rate, 2)::DECIMAL(15, 2) AS amount_brl,
  fx_rate, tax_withheld_eur,
  round(tax_withheld_eur::DECIMAL(25, 2) * fx_rate, 2)::DECIMAL(15, 2) AS tax_withheld_brl,
  rate_pct AS expected_tax_rate, fraud_score, event_time AS ingestion_timestamp, arrived_at
FROM with_customer
JOIN date_dim ON calendar_date = event_time::DATE
JOIN taxrate_dim ON country_cd = residency_cd AND effective_date <= calendar_date
QUALIFY row_number() OVER (PARTITION BY transaction_id
                           ORDER BY date_sk, effective_date DESC, tax_period_sk DESC) = 1
