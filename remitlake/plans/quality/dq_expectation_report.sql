-- uses: fact_rule_outcomes
WITH counts(check_name, total, failed, bar) AS (
  SELECT 'transaction_id_not_null', count(*), count(*) FILTER (lacks_id), 1.000
  FROM fact_rule_outcomes
  UNION ALL
  SELECT 'fraud_score_range', count(fraud_score), count(*) FILTER (bad_score), 1.000
  FROM fact_rule_outcomes
  UNION ALL
  SELECT 'amount_eur_positive', count(*), count(*) FILTER (bad_amount), 0.999
  FROM fact_rule_outcomes
  UNION ALL
  SELECT 'customer_sk_foreign_key', count(*), count(*) FILTER (orphan), 1.000
  FROM fact_rule_outcomes
)
SELECT check_name, total, failed, (total - failed) / nullif(total, 0) AS pass_ratio,
  bar::DOUBLE AS threshold, total - failed >= bar * total AS passed
FROM counts
