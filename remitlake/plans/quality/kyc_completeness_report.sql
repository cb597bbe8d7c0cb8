WITH sizes AS (
  SELECT date_trunc('month', ingestion_timestamp)::DATE AS month_start,
    unnest(['customer_id', 'identifiers', 'residency', 'onboarding_date', 'kyc_status',
            'verification_level']) AS field_name,
    unnest([len(customer_id), len(identifiers), len(residency), len(onboarding_date),
            len(kyc_status), len(verification_level)]) AS size
  FROM kyc_profiles
)
SELECT month_start, field_name, count(*) AS profiles, count(*) FILTER (size > 0) AS populated,
  populated / profiles AS completeness, completeness > 0.98 AS passes_check
FROM sizes
GROUP BY 1, 2
