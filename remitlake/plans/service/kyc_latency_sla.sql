WITH delays AS (
  SELECT ingestion_timestamp::DATE AS ingest_date,
    (epoch_us(ingestion_timestamp) - epoch_us(publish_time)) / 1000000 AS delay
  FROM kyc_profiles
  WHERE publish_time <= ingestion_timestamp
)
SELECT ingest_date, count(*) AS profiles,
  list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay_s,
  max(delay) AS max_delay_s, p95_delay_s < 300 AS sla_met
FROM delays
GROUP BY ingest_date
