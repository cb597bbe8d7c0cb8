-- uses: checked_kyc_messages, remit_dead_letters, bulletin_entries
WITH fates(source, arrived, fate) AS (
  SELECT 'kyc_messages', publish_time, if(error IS NULL, 'out', 'rejected')
  FROM checked_kyc_messages
  UNION ALL
  SELECT 'remit_messages', arrived_at,
    CASE WHEN reason IS NULL THEN 'out' WHEN reason = 'DUPLICATE' THEN 'again' ELSE 'rejected' END
  FROM remit_messages LEFT JOIN remit_dead_letters USING (message_id)
  UNION ALL
  SELECT 'regulatory_feeds', received_at,
    if(feed_id IN (SELECT feed_id FROM bulletin_entries WHERE status = 'OK'), 'out', 'rejected')
  FROM regulatory_feeds
)
SELECT source, arrived::DATE AS arrival_date, count(*) AS rows_in,
  count(*) FILTER (fate = 'out') AS rows_out,
  count(*) FILTER (fate = 'rejected') AS rows_rejected,
  count(*) FILTER (fate = 'again') AS rows_duplicate
FROM fates
GROUP BY 1, 2
