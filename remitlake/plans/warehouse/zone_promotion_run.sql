-- uses: remit_dead_letters, loadable_transfers
WITH gate AS (
  SELECT arrived_at::DATE AS arrival_date, count(*) AS raw_rows,
    count(*) FILTER (reason IS NULL OR reason = 'DUPLICATE') AS sound_rows,
    count(*) FILTER (reason IS NULL) AS refined_rows,
    1000 * sound_rows > 995 * raw_rows AS gate_passed
  FROM remit_messages LEFT JOIN remit_dead_letters USING (message_id)
  GROUP BY 1
)
SELECT gate.*, count(transaction_id) AS curated_rows,
  coalesce(sum(amount_eur), 0)::DECIMAL(25, 2) AS curated_eur,
  count(*) FILTER (fraud_score > 0.8) AS curated_alerts
FROM gate LEFT JOIN loadable_transfers ON gate_passed AND arrived_at::DATE = arrival_date
GROUP BY ALL
