-- Every pair of customers with an identifier in common.
WITH held AS (
  SELECT DISTINCT customer_id, item.type AS kind, item.value_token AS token
  FROM (SELECT customer_id, unnest(identifiers) AS item FROM kyc_profiles)
)
SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
FROM held a JOIN held b USING (kind, token)
WHERE a.customer_id <> b.customer_id
