-- uses: identity_links
WITH RECURSIVE reachable(customer_id, reached) AS (
  SELECT DISTINCT customer_id, customer_id FROM kyc_profiles
  UNION
  SELECT customer_id, other FROM reachable JOIN identity_links ON one = reached
)
SELECT customer_id, min(reached) AS cluster_id, count(*) AS cluster_size
FROM reachable
GROUP BY customer_id
