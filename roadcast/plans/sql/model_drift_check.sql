WITH
-- include: scored
h AS (
  SELECT target_id, count(*)::BIGINT AS n_test, count(*) FILTER (WHERE prediction = label) / count(*) AS current_accuracy
  FROM pred WHERE NOT is_train GROUP BY 1
)
SELECT c.target_id, c.version, c.accuracy AS recorded_accuracy, h.current_accuracy, h.n_test, h.current_accuracy - c.accuracy AS change
FROM current_models c JOIN h USING (target_id)
