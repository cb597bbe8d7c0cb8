-- uses: judged_facts
WITH decisions AS (
  SELECT pct, fraud, amount_eur, fraud_score > pct / 100 AS flagged
  FROM range(101) thresholds(pct) LEFT JOIN judged_facts ON fraud_score IS NOT NULL
)
SELECT pct::INTEGER AS threshold_pct,
  count(*) FILTER (flagged AND fraud) AS true_positives,
  count(*) FILTER (flagged AND NOT fraud) AS false_positives,
  count(*) FILTER (NOT flagged AND fraud) AS false_negatives,
  true_positives / nullif(true_positives + false_positives, 0) AS "precision",
  true_positives / nullif(true_positives + false_negatives, 0) AS recall,
  coalesce(sum(amount_eur) FILTER (flagged AND fraud), 0)::DECIMAL(25, 2) AS caught_eur
FROM decisions
GROUP BY pct
