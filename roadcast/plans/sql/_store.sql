sw AS (
  SELECT written_at AT TIME ZONE 'UTC' AS written_at, db, key, field, value FROM store_writes
),
series_writes AS (
  SELECT * FROM sw
  WHERE db = 1 AND regexp_full_match(key, '[0-9]{8}_[0-9]{4}') AND regexp_full_match(field, '([01][0-9]|2[0-3])[0-5][0-9]')
    AND try_strptime(substr(key, 1, 8), '%Y%m%d') IS NOT NULL
),
entries AS (
  SELECT key, field, arg_max(value, (written_at, value)) AS value FROM series_writes GROUP BY key, field
),
store_buckets AS (
  SELECT substr(key, 10, 4) AS monitor_id,
         strptime(substr(key, 1, 8) || field, '%Y%m%d%H%M') AS bucket_ts,
         TRY_CAST(regexp_extract(value, '^([0-9]+)-([0-9]+)$', 1) AS BIGINT) AS speed_sum,
         TRY_CAST(regexp_extract(value, '^([0-9]+)-([0-9]+)$', 2) AS BIGINT) AS vehicle_count
  FROM entries
  WHERE regexp_full_match(value, '[0-9]+-[0-9]+')
    AND TRY_CAST(regexp_extract(value, '^([0-9]+)-([0-9]+)$', 2) AS BIGINT) > 0
    AND TRY_CAST(regexp_extract(value, '^([0-9]+)-([0-9]+)$', 1) AS BIGINT) IS NOT NULL
),
