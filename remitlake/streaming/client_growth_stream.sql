WITH signups AS (
  SELECT ingestion_timestamp::DATE AS signup_date, channel
  FROM kyc_profiles
  QUALIFY row_number() OVER (PARTITION BY customer_id
                             ORDER BY ingestion_timestamp, channel NULLS LAST) = 1
)
SELECT signup_date, channel, count(*) AS new_kyc_count,
  (sum(count(*)) OVER (PARTITION BY channel ORDER BY signup_date))::BIGINT AS cumulative_count
FROM signups
GROUP BY 1, 2
