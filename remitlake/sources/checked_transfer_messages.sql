-- Each transfer message with its typed fields and, if it is unsound, the reason.
WITH fields AS (
  SELECT ['transaction_id', 'customer_id', 'event_time', 'amount_eur', 'fx_rate',
          'tax_withheld_eur', 'fraud_score', 'transaction_type', 'channel', 'origin_country',
          'destination_country', 'remit_reference'] AS names, *,
         -- DuckDB tolerates trailing commas and NaN in JSON; look for them outside strings.
         regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g') AS skeleton
  FROM remit_messages
), split AS (
  SELECT *, list_transform(CASE
    WHEN content_type = 'csv' AND regexp_full_match(
         payload, '("([^"]|"")*"|[^",\r\n]*)(,("([^"]|"")*"|[^",\r\n]*)){11}(\r?\n)?')
    THEN list_transform(
         regexp_extract_all(rtrim(payload, chr(13) || chr(10)) || ',', '("([^"]|"")*"|[^",]*),', 1),
         lambda cell: if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell))
    WHEN content_type = 'json' AND try(json_type(payload)) = 'OBJECT'
         AND NOT regexp_matches(skeleton, ',\s*[}\]]|(?i)nan|inf')
    THEN list_transform(names, lambda name: try(json_extract_string(payload, '$.' || name)))
  END, lambda cell: nullif(cell, '')) AS c
  FROM fields
), typed AS (
  SELECT message_id, arrived_at, payload, names, c,
    c[1] AS transaction_id,
    c[2] AS customer_id,
    CASE WHEN c[3] NOT LIKE '0000%' AND regexp_full_match(c[3],
      '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{3})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))')
      THEN try_cast(c[3] AS TIMESTAMPTZ) END AS event_time,
    CASE WHEN regexp_full_match(c[4], '-?\d{1,9}(\.\d{1,2})?')
      THEN try_cast(c[4] AS DECIMAL(15, 2)) END AS amount_eur,
    CASE WHEN regexp_full_match(c[5], '\d{1,4}(\.\d{1,6})?')
      THEN try_cast(c[5] AS DECIMAL(10, 6)) END AS fx_rate,
    CASE WHEN regexp_full_match(c[6], '-?\d{1,9}(\.\d{1,2})?')
      THEN try_cast(c[6] AS DECIMAL(15, 2)) END AS tax_withheld_eur,
    CASE WHEN regexp_full_match(c[7], '-?\d+(\.\d+)?') THEN try_cast(c[7] AS DOUBLE) END AS fraud_score,
    c[8] AS transaction_type, c[9] AS channel, c[10] AS origin_country,
    c[11] AS destination_country, c[12] AS remit_reference
  FROM split
), faults AS (
  SELECT *,
    names[list_filter([1, 2, 3, 4, 5], lambda i: c[i] IS NULL)[1]] AS missing,
    CASE WHEN event_time IS NULL THEN 'event_time'
         WHEN amount_eur IS NULL THEN 'amount_eur'
         WHEN fx_rate IS NULL THEN 'fx_rate'
         WHEN c[6] IS NOT NULL AND tax_withheld_eur IS NULL THEN 'tax_withheld_eur'
         WHEN c[7] IS NOT NULL AND fraud_score IS NULL THEN 'fraud_score' END AS malformed
  FROM typed
)
SELECT * EXCLUDE (names, c, missing, malformed),
  CASE WHEN c IS NULL THEN 'UNREADABLE'
       WHEN missing IS NOT NULL THEN 'MISSING_FIELD'
       WHEN malformed IS NOT NULL THEN 'BAD_VALUE'
       WHEN amount_eur <= 0 THEN 'AMOUNT_NOT_POSITIVE'
       WHEN fraud_score NOT BETWEEN 0 AND 1 THEN 'SCORE_OUT_OF_RANGE' END AS reason,
  CASE WHEN c IS NOT NULL THEN coalesce(missing, malformed) END AS field_name
FROM faults
