-- The first loaded row of each transaction.
SELECT * FROM transaction_fact
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY transaction_sk) = 1
