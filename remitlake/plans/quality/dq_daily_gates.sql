-- uses: fact_rule_outcomes
SELECT date_sk, count(*) AS transactions,
  count(*) FILTER (ingestion_timestamp IS NOT NULL AND origin_country IS NOT NULL
    AND destination_country IS NOT NULL AND fraud_score IS NOT NULL) / count(*) AS completeness,
  (count(*) - count(*) FILTER (bad_amount OR orphan OR bad_score OR lacks_id)) / count(*)
    AS validity,
  completeness > 0.98 AND validity > 0.995 AS passed
FROM fact_rule_outcomes
GROUP BY date_sk
