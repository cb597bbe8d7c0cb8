-- The columns of late_event_stream that do not depend on where batches end.
-- uses: checked_transfer_messages
SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, count(*) AS messages,
  count(*) FILTER (arrived_at > event_time + INTERVAL 15 MINUTE) AS overdue
FROM checked_transfer_messages
WHERE reason IS NULL AND event_time <= arrived_at
GROUP BY 1
