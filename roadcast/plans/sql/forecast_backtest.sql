WITH
-- include: series
f AS (
  SELECT strptime(key, '%Y-%m-%d %H:%M:%S') AS as_of, field AS target_id, arg_max(value, (written_at, value)) AS v
  FROM store_writes
  WHERE db = 1 AND regexp_full_match(key, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(key, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  GROUP BY 1, 2
),
p AS (
  SELECT as_of, target_id, CASE WHEN regexp_full_match(v, '[0-9]+(\.[0-9]+)?') AND TRY_CAST(v AS DOUBLE) = floor(TRY_CAST(v AS DOUBLE))
                                 AND TRY_CAST(v AS DOUBLE) BETWEEN 0 AND 10 THEN TRY_CAST(v AS DOUBLE)::INTEGER END AS predicted
  FROM f
)
SELECT p.as_of, p.target_id, p.predicted, s.speed_class AS observed, p.predicted = s.speed_class AS hit,
       (p.predicted >= 4) = (s.speed_class >= 4) AS clear_hit
FROM p LEFT JOIN series s ON s.monitor_id = p.target_id AND s.bucket_ts = date_trunc('minute', p.as_of)
