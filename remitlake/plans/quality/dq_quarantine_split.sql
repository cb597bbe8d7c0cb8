-- uses: fact_rule_outcomes
SELECT transaction_sk, transaction_id, customer_sk, amount_eur, fraud_score,
  list_filter([if(bad_amount, 'amount_eur_positive', NULL),
               if(orphan, 'customer_sk_foreign_key', NULL),
               if(bad_score, 'fraud_score_range', NULL),
               if(lacks_id, 'transaction_id_not_null', NULL)],
              lambda rule: rule IS NOT NULL) AS failed_rules
FROM fact_rule_outcomes
WHERE bad_amount OR orphan OR bad_score OR lacks_id
