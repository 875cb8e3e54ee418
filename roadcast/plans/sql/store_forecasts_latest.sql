WITH f AS (
  SELECT strptime(key, '%Y-%m-%d %H:%M:%S') AS as_of, field AS target_id, value, written_at AT TIME ZONE 'UTC' AS written_at
  FROM store_writes
  WHERE db = 1 AND regexp_full_match(key, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(key, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
l AS (
  SELECT as_of, target_id, arg_max(value, (written_at, value)) AS stored_value, max(written_at) AS written_at FROM f GROUP BY 1, 2
),
c AS (
  SELECT *, CASE WHEN regexp_full_match(stored_value, '[0-9]+(\.[0-9]+)?')
                  AND TRY_CAST(stored_value AS DOUBLE) = floor(TRY_CAST(stored_value AS DOUBLE))
                  AND TRY_CAST(stored_value AS DOUBLE) BETWEEN 0 AND 10
             THEN TRY_CAST(stored_value AS DOUBLE)::INTEGER END AS speed_class
  FROM l
)
SELECT as_of, target_id, stored_value, written_at, speed_class, speed_class >= 4 AS is_clear FROM c
