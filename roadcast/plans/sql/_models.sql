w AS (SELECT DISTINCT target_id, version, speed_class, weights FROM model_weights),
integrity AS (
  SELECT target_id, version,
         count(DISTINCT speed_class) FILTER (WHERE speed_class BETWEEN 0 AND 10)::INTEGER AS n_classes,
         count(*)::BIGINT AS n_rows,
         count(*) FILTER (WHERE NOT (len(weights) = 15 AND list_count(weights) = 15))::BIGINT AS bad_length
  FROM w GROUP BY 1, 2
),
usable AS (
  SELECT v.target_id, v.version, v.trained_at AT TIME ZONE 'UTC' AS trained_at, v.accuracy, v.model_path
  FROM model_versions v JOIN integrity i USING (target_id, version)
  WHERE v.model_path IS NOT NULL AND v.accuracy > 0 AND i.n_classes = 11 AND i.n_rows = 11 AND i.bad_length = 0
),
current_models AS (
  SELECT target_id, arg_max(version, trained_at) AS version, max(trained_at) AS trained_at,
         arg_max(accuracy, trained_at) AS accuracy, arg_max(model_path, trained_at) AS model_path
  FROM usable GROUP BY target_id
),
matrices AS (
  SELECT c.target_id, c.version, list(w.weights ORDER BY w.speed_class) AS W
  FROM current_models c JOIN w USING (target_id, version) GROUP BY 1, 2
),
