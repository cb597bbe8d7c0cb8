-- Each KYC message with its top-level members, as JSON, and the first rule it breaks.
WITH decoded AS (
  SELECT *, try(decode(payload)) AS text FROM kyc_messages
), parsed AS (
  -- DuckDB tolerates trailing commas and NaN in JSON; look for them outside strings.
  SELECT *, CASE WHEN json_valid(text) AND NOT regexp_matches(
    regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[}\]]|(?i)nan|inf'
  ) THEN text END AS document
  FROM decoded
), last_values AS (
  SELECT document, e.key, arg_max_null(e.value::VARCHAR, e.id) AS value
  FROM parsed, json_each(if(json_type(document) = 'OBJECT', document, '{}')) e
  GROUP BY ALL
), objects AS (
  SELECT document, map(list(key), list(coalesce(value, 'null'))) AS members
  FROM last_values GROUP BY document
), listed AS (
  SELECT *,
    list_transform(json_extract(members['identifiers'], '$[*]'),
                   lambda item: coalesce(item::VARCHAR, 'null')) AS identifier_items,
    list_transform(json_extract(members['residency'], '$[*]'),
                   lambda item: coalesce(item::VARCHAR, 'null')) AS residency_items
  FROM parsed LEFT JOIN objects USING (document)
), faults AS (
  SELECT *,
    list_filter(['customerId', 'identifiers', 'residency', 'onboardingDate'],
                lambda name: members[name] IS NULL)[1] AS absent_key,
    list_filter(identifier_items, lambda item:
      coalesce(item ->> '$.type', '') NOT IN ('CPF', 'PPS', 'PASSPORT'))[1] AS bad_identifier,
    list_filter(residency_items, lambda item:
      coalesce(item ->> '$.country', '') NOT IN ('IE', 'BR'))[1] AS bad_stay
  FROM listed
)
SELECT message_id, publish_time, channel, text, members, identifier_items, residency_items,
  CASE WHEN text IS NULL THEN 'Processing error'
       WHEN document IS NULL THEN 'Invalid JSON'
       WHEN json_type(document) NOT IN ('OBJECT', 'ARRAY', 'VARCHAR') THEN 'Processing error'
       WHEN absent_key IS NOT NULL THEN 'Missing required field: ' || absent_key
       WHEN members['identifiers'] NOT LIKE '[%' THEN 'Identifiers must be a list'
       WHEN bad_identifier NOT LIKE '{%' THEN 'Processing error'
       WHEN bad_identifier IS NOT NULL
         THEN 'Invalid identifier type: ' || coalesce(bad_identifier ->> '$.type', 'None')
       WHEN len(residency_items) = 0 THEN 'At least one residency record required'
       WHEN bad_stay NOT LIKE '{%' THEN 'Processing error'
       WHEN bad_stay IS NOT NULL
         THEN 'Invalid country: ' || coalesce(bad_stay ->> '$.country', 'None')
       WHEN members['customerId'] = 'null' THEN 'Missing required field: customerId' END AS error
FROM faults
