WITH days AS (
  SELECT unnest(generate_series(
    coalesce(least((SELECT min(calendar_date) FROM date_dim),
                   (SELECT min(ingestion_timestamp)::DATE FROM transaction_fact)),
             DATE '2025-12-31'),
    DATE '2026-12-31', INTERVAL 1 DAY))::DATE AS calendar_date
)
SELECT calendar_date, strftime(calendar_date, '%Y%m%d')::BIGINT AS date_sk,
  year(calendar_date)::INTEGER AS fiscal_year_ie, quarter(calendar_date)::INTEGER AS quarter
FROM days ANTI JOIN date_dim USING (calendar_date)
