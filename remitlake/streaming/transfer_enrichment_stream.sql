-- uses: accepted_transfers
WITH states AS (
  SELECT customer_id, ingestion_timestamp AS kyc_as_of,
    bool_and(kyc_status IS NOT DISTINCT FROM 'VERIFIED') AS verified
  FROM kyc_profiles GROUP BY 1, 2
)
SELECT transaction_id, a.customer_id,
  CASE WHEN arrived_at >= event_time THEN (epoch_us(arrived_at) - epoch_us(event_time)) // 1000 END
    AS processing_latency_ms,
  kyc_as_of, coalesce(verified, false) AS kyc_verified, fraud_score > 0.8 AS fraud_flag,
  round((5 + list_count([tax_withheld_eur::VARCHAR, fraud_score::VARCHAR, transaction_type, channel,
                         origin_country, destination_country, remit_reference])) / 12, 3)
    AS data_quality_score
FROM accepted_transfers a
ASOF LEFT JOIN states s ON a.customer_id = s.customer_id AND event_time >= kyc_as_of
