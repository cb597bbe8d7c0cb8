-- Each rate entry of each bulletin. DuckDB has no XML parser, so XML is matched against the
-- grammar of the bulletins as the authorities write them: one notice and any number of rates.
WITH bulletins AS (
  SELECT feed_id, received_at,
    regexp_extract(body, '<bulletin country="([^"]*)"', 1) AS country,
    list_transform(
      regexp_extract_all(regexp_replace(body, '(?s)<!\[CDATA\[.*?\]\]>', '', 'g'), '<rate[^>]*/>'),
      lambda tag: {'effective': regexp_extract(tag, 'effective="([^"]*)"', 1),
                   'value': regexp_extract(tag, 'value="([^"]*)"', 1)}) AS rates
  FROM regulatory_feeds
  WHERE content_type = 'xml' AND regexp_full_match(body,
    '(?s)(<\?xml[^>]*>)?\s*<bulletin( country="[^"<&]*")?>(\s|<notice/>'
    || '|<notice>([^<&]|&(amp|lt|gt|quot|apos);|<!\[CDATA\[.*?\]\]>)*</notice>'
    || '|<rate( \w+="[^"<&]*")* ?/>)*</bulletin>\s*')
  UNION ALL
  SELECT feed_id, received_at, try(body ->> '$.country'),
    list_transform(try(json_extract(body, '$.rates[*]')),
      lambda item: {'effective': item ->> '$.effective', 'value': item ->> '$.value'})
  FROM regulatory_feeds
  WHERE content_type = 'json' AND try(json_type(body)) = 'OBJECT'
), listed AS (
  SELECT *, unnest(rates) AS entry, generate_subscripts(rates, 1)::INTEGER AS entry_no
  FROM bulletins
), typed AS (
  SELECT feed_id, received_at, entry_no,
    CASE WHEN country IN ('IE', 'BR') THEN country END AS country_cd,
    CASE WHEN regexp_full_match(entry.effective, '\d{4}-\d\d-\d\d')
          AND entry.effective NOT LIKE '0000%'
      THEN try_cast(entry.effective AS DATE) END AS effective_date,
    CASE WHEN regexp_full_match(entry.value, '0(\.\d{1,4})?')
      THEN try_cast(entry.value AS DECIMAL(5, 4)) END AS rate_pct
  FROM listed
)
SELECT *, CASE WHEN country_cd IS NULL THEN 'BAD_COUNTRY'
               WHEN effective_date IS NULL THEN 'BAD_DATE'
               WHEN rate_pct IS NULL THEN 'BAD_RATE' ELSE 'OK' END AS status
FROM typed
UNION ALL
SELECT feed_id, received_at, 0, NULL, NULL, NULL, 'UNREADABLE'
FROM regulatory_feeds ANTI JOIN bulletins USING (feed_id)
