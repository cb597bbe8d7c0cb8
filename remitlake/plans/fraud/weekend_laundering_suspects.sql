-- uses: facts_without_replays
SELECT customer_id, date_trunc('week', ingestion_timestamp)::DATE + 5 AS weekend_start,
  count(*) AS transfers, sum(amount_eur)::DECIMAL(25, 2) AS total_eur,
  max(amount_eur) AS largest_eur, count(*) FILTER (fraud_score > 0.8) AS alerts
FROM facts_without_replays JOIN customer_dim USING (customer_sk)
WHERE amount_eur > 0 AND amount_eur <= 10000 AND isodow(ingestion_timestamp) >= 6
GROUP BY 1, 2
HAVING total_eur > 10000
