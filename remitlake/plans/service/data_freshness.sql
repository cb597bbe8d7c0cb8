SELECT source_system,
  max(ingestion_timestamp) FILTER (ingestion_timestamp <= moment) AS latest_ingestion,
  (epoch_us(moment) - epoch_us(latest_ingestion)) / 1000000 AS lag_seconds,
  count(*) FILTER (ingestion_timestamp > moment) AS future_rows,
  coalesce(lag_seconds < 900, false) AS is_fresh
FROM (SELECT *, TIMESTAMPTZ '2025-12-31 23:00:00+00' AS moment FROM transaction_fact)
GROUP BY source_system, moment
