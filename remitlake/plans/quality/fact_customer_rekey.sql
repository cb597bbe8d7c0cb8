SELECT transaction_sk, booked.customer_id, booked.customer_sk AS booked_sk,
  ruling.customer_sk AS correct_sk, booked.residency_cd AS booked_residency_cd,
  ruling.residency_cd AS correct_residency_cd
FROM transaction_fact f
JOIN customer_dim booked ON booked.customer_sk = f.customer_sk
LEFT JOIN customer_dim ruling ON ruling.customer_id = booked.customer_id
  AND ruling.valid_from <= ingestion_timestamp
  AND ingestion_timestamp < coalesce(ruling.valid_to, 'infinity')
WHERE ingestion_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_sk
                           ORDER BY ruling.valid_from DESC, ruling.customer_sk DESC) = 1
  AND correct_sk IS DISTINCT FROM booked_sk
