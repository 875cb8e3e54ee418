WITH
-- include: scored
held AS (SELECT * FROM pred WHERE NOT is_train),
classes AS (SELECT DISTINCT target_id, label AS speed_class FROM held UNION SELECT DISTINCT target_id, prediction FROM held),
s AS (
  SELECT c.target_id, c.speed_class,
         count(*) FILTER (WHERE h.label = c.speed_class)::BIGINT AS n_label,
         count(*) FILTER (WHERE h.prediction = c.speed_class)::BIGINT AS n_predicted,
         count(*) FILTER (WHERE h.label = c.speed_class AND h.prediction = c.speed_class)::BIGINT AS n_hit
  FROM classes c JOIN held h USING (target_id) GROUP BY 1, 2
)
SELECT target_id, speed_class::INTEGER AS speed_class, n_label, n_predicted, n_hit,
       CASE WHEN n_predicted > 0 THEN n_hit / n_predicted END AS precision,
       CASE WHEN n_label > 0 THEN n_hit / n_label END AS recall
FROM s
