WITH r AS (
  SELECT target_id, version, accuracy, trained_at, accuracy > 0 AS accepted FROM model_versions
)
SELECT a.target_id, a.version, a.accuracy, a.accepted,
  (SELECT arg_max(b.version, b.trained_at) FROM r b WHERE b.target_id = a.target_id AND b.accepted AND b.trained_at < a.trained_at) AS previous_current,
  CASE WHEN a.accepted THEN a.version
       ELSE (SELECT arg_max(b.version, b.trained_at) FROM r b WHERE b.target_id = a.target_id AND b.accepted AND b.trained_at < a.trained_at) END AS current_after
FROM r a
