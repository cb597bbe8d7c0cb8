-- Each customer's newest open version.
SELECT * FROM customer_dim
WHERE valid_to IS NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC, customer_sk DESC) = 1
