WITH
-- include: series
-- include: requests
-- include: models
fc AS (
  SELECT f.target_id, f.as_ts, m.version,
         CASE WHEN m.W IS NOT NULL THEN (list_position(list_transform(m.W, lambda wr: list_dot_product(wr, f.features)),
              list_max(list_transform(m.W, lambda wr: list_dot_product(wr, f.features)))) - 1)::INTEGER END AS speed_class
  FROM sfeat f LEFT JOIN matrices m USING (target_id)
)
SELECT v.request_id, v.target_id, v.as_ts, fc.version, fc.speed_class, fc.speed_class >= 4 AS is_clear
FROM valid v JOIN fc USING (target_id, as_ts)
