WITH landed(source, arrived, id, size) AS (
  SELECT 'kyc_messages', publish_time, message_id, octet_length(payload) FROM kyc_messages
  UNION ALL
  SELECT 'remit_messages', arrived_at, message_id, coalesce(strlen(payload), 0) FROM remit_messages
  UNION ALL
  SELECT 'regulatory_feeds', received_at, feed_id, coalesce(strlen(body), 0) FROM regulatory_feeds
)
SELECT source, arrived::DATE AS arrival_date, count(*) AS row_count,
  count(DISTINCT id) AS distinct_ids, sum(size)::BIGINT AS payload_bytes,
  count(*) FILTER (size = 0) AS empty_payloads
FROM landed
GROUP BY 1, 2
