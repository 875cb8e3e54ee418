WITH reg AS (
  SELECT field AS target_id, arg_max(value, (written_at, value)) AS model_path, max(written_at AT TIME ZONE 'UTC') AS registered_at
  FROM store_writes WHERE db = 1 AND key = 'model' GROUP BY field
)
SELECT target_id, model_path, registered_at,
  CASE WHEN contains(model_path, '_') AND regexp_full_match(regexp_extract(model_path, '_([^_]*)$', 1), '[0-9]{14}')
       THEN regexp_extract(model_path, '_([^_]*)$', 1) END AS version,
  model_path IN (SELECT model_path FROM model_versions WHERE model_path IS NOT NULL) AS known
FROM reg
