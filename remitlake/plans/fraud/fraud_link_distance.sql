-- uses: identity_links, judged_facts
WITH RECURSIVE wave(customer_id, hops, nearest_confirmed_id) USING KEY (customer_id) AS (
  SELECT DISTINCT customer_id, 0, customer_id
  FROM judged_facts JOIN customer_dim USING (customer_sk)
  WHERE fraud
  UNION ALL
  SELECT other, min(hops) + 1, min(nearest_confirmed_id)
  FROM wave JOIN identity_links ON one = customer_id
  WHERE other NOT IN (SELECT customer_id FROM recurring.wave)
  GROUP BY other
)
SELECT * FROM wave
