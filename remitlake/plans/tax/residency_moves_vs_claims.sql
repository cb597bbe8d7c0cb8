-- uses: residency_moves
WITH people AS (
  SELECT
    (SELECT count(*) FROM residency_moves m WHERE m.customer_id = c.customer_id) AS moves,
    count(claim_id) AS claims, coalesce(sum(claimed_eur), 0)::DOUBLE AS claimed
  FROM (SELECT DISTINCT customer_id FROM customer_dim) c LEFT JOIN treaty_claims USING (customer_id)
  GROUP BY c.customer_id
)
SELECT count(*) AS customers, count(*) FILTER (moves > 0) AS movers,
  avg(claims) FILTER (moves > 0) AS avg_claims_movers,
  avg(claims) FILTER (moves = 0) AS avg_claims_stayers,
  nullif(corr(moves, claims), 'NaN'::DOUBLE) AS corr_moves_claims,
  nullif(corr(moves, claimed), 'NaN'::DOUBLE) AS corr_moves_amount
FROM people
