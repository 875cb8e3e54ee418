WITH
-- include: series
-- include: requests
-- include: models
fc AS (
  SELECT f.target_id, f.as_ts,
         CASE WHEN m.W IS NOT NULL THEN (list_position(list_transform(m.W, lambda wr: list_dot_product(wr, f.features)),
              list_max(list_transform(m.W, lambda wr: list_dot_product(wr, f.features)))) - 1)::INTEGER END AS speed_class
  FROM sfeat f LEFT JOIN matrices m USING (target_id)
),
run AS (SELECT DISTINCT as_ts AS as_of, target_id, speed_class, speed_class >= 4 AS is_clear FROM fc WHERE speed_class IS NOT NULL),
f AS (
  SELECT strptime(key, '%Y-%m-%d %H:%M:%S') AS as_of, field AS target_id, arg_max(value, (written_at, value)) AS v
  FROM store_writes
  WHERE db = 1 AND regexp_full_match(key, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND try_strptime(key, '%Y-%m-%d %H:%M:%S') IS NOT NULL
  GROUP BY 1, 2
),
old AS (
  SELECT as_of, target_id, CASE WHEN regexp_full_match(v, '[0-9]+(\.[0-9]+)?') AND TRY_CAST(v AS DOUBLE) = floor(TRY_CAST(v AS DOUBLE))
                                 AND TRY_CAST(v AS DOUBLE) BETWEEN 0 AND 10 THEN TRY_CAST(v AS DOUBLE)::INTEGER END AS speed_class
  FROM f
)
SELECT as_of, target_id, speed_class, is_clear, 'run' AS origin FROM run
UNION ALL
SELECT o.as_of, o.target_id, o.speed_class, o.speed_class >= 4 AS is_clear, 'store' AS origin
FROM old o ANTI JOIN run r ON r.as_of = o.as_of AND r.target_id = o.target_id
