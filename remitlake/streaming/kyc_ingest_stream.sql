-- uses: checked_kyc_messages
WITH profiles AS (
  SELECT members['customerId'] ->> '$' AS customer_id,
    list_transform(identifier_items, lambda item: {
      'type': item ->> '$.type',
      'value_token': CASE
        WHEN json_extract(item, '$.value')::VARCHAR NOT IN ('null', '""', '0', '0.0', 'false')
        THEN sha256('demo-salt' || (item ->> '$.value')) END}) AS identifiers,
    list_transform(residency_items, lambda item: {
      'country': item ->> '$.country', 'startDate': item ->> '$.startDate'}) AS residency,
    members['onboardingDate'] ->> '$' AS onboarding_date,
    coalesce(members['status'], '"PENDING"') ->> '$' AS kyc_status,
    coalesce(members['verificationLevel'], '"BASIC"') ->> '$' AS verification_level,
    channel, publish_time
  FROM checked_kyc_messages
  WHERE error IS NULL
)
SELECT * EXCLUDE (channel, publish_time),
  round(len(list_filter([len(customer_id), len(identifiers), len(residency), len(onboarding_date),
                         len(kyc_status), len(verification_level)], lambda size: size > 0)) / 7, 3)
    AS dq_completeness_score,
  'mobile-app-api' AS source_system, '1.0.0' AS pipeline_version, channel, publish_time
FROM profiles
