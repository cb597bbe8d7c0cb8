-- uses: accepted_transfers
WITH compared AS (
  SELECT transaction_id, event_time, a.amount_eur AS sent, count(transaction_sk) AS copies,
    sum(f.amount_eur) AS loaded
  FROM accepted_transfers a LEFT JOIN transaction_fact f USING (transaction_id)
  GROUP BY ALL
)
SELECT event_time::DATE AS event_date,
  CASE WHEN copies = 0 THEN 'NOT_LOADED' WHEN copies > 1 THEN 'LOADED_REPEATEDLY'
       WHEN loaded <> sent THEN 'AMOUNT_DIFFERS' ELSE 'MATCHED' END AS outcome,
  count(*) AS transactions, sum(sent)::DECIMAL(25, 2) AS source_eur,
  coalesce(sum(loaded), 0)::DECIMAL(25, 2) AS fact_eur
FROM compared
GROUP BY 1, 2
