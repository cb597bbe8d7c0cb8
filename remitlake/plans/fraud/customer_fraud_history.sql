-- uses: period_activity
SELECT * EXCLUDE (customer_id)
FROM period_activity
WHERE cpf_token = (SELECT cpf_token FROM customer_dim WHERE cpf_token IS NOT NULL
                   GROUP BY cpf_token ORDER BY count(*) DESC, cpf_token LIMIT 1)
