WITH all_slots AS (
  SELECT slot, date_trunc('month', slot)::DATE AS month_start,
    slot IN (SELECT time_bucket(INTERVAL 5 MINUTE, ingestion_timestamp::TIMESTAMP)
             FROM transaction_fact WHERE ingestion_timestamp IS NOT NULL) AS up
  FROM range(TIMESTAMP '2025-01-01', TIMESTAMP '2025-12-31 23:00:00', INTERVAL 5 MINUTE) t(slot)
), numbered AS (
  SELECT *, sum(up::INTEGER) OVER (ORDER BY slot) AS run FROM all_slots
), runs AS (
  SELECT month_start, count(*) AS size, count(*) FILTER (NOT up) AS down
  FROM numbered GROUP BY month_start, run
)
SELECT month_start, sum(size)::BIGINT AS slots, sum(size - down)::BIGINT AS slots_up,
  slots_up / slots AS availability, 1000 * slots_up >= 999 * slots AS sla_met,
  count(*) FILTER (down > 0) AS outages, 5 * max(down) AS longest_outage_minutes
FROM runs
GROUP BY month_start
