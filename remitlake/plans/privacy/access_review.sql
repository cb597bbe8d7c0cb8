-- uses: visible_facts
WITH viewers AS (
  SELECT viewer, count(*) FILTER (
    coalesce(expires_at, 'infinity') > TIMESTAMPTZ '2025-12-31 23:00:00+00') AS live_grants
  FROM access_grants WHERE viewer IS NOT NULL GROUP BY viewer
)
SELECT viewer, live_grants, count(transaction_sk) AS visible_rows,
  count(DISTINCT customer_sk) AS visible_customers,
  coalesce(sum(amount_eur), 0)::DECIMAL(25, 2) AS visible_eur
FROM viewers LEFT JOIN visible_facts USING (viewer)
GROUP BY 1, 2
