WITH
-- include: congestion
-- include: models
links AS (SELECT DISTINCT target_id, position, neighbor_id FROM monitor_links),
asks AS (
  SELECT DISTINCT l.target_id, c.bucket_ts + g.ahead * INTERVAL 1 MINUTE AS forecast_ts
  FROM links l JOIN mc c ON c.monitor_id = l.neighbor_id CROSS JOIN range(1, 4) g(ahead)
),
svals AS (
  SELECT a.target_id, a.forecast_ts, s.slot, coalesce(c.avg_speed, -1.0) AS value
  FROM asks a CROSS JOIN range(0, 15) s(slot)
  LEFT JOIN links l ON l.target_id = a.target_id AND l.position = s.slot % 5
  LEFT JOIN mc c ON c.monitor_id = l.neighbor_id AND c.bucket_ts = a.forecast_ts - (3 - s.slot // 5) * INTERVAL 1 MINUTE
),
scores AS (
  SELECT v.target_id, v.forecast_ts, m.version, list_transform(m.W, lambda wr: list_dot_product(wr, v.features)) AS z
  FROM (SELECT target_id, forecast_ts, list(value ORDER BY slot) AS features FROM svals GROUP BY 1, 2) v JOIN matrices m USING (target_id)
),
classes AS (SELECT *, (list_position(z, list_max(z)) - 1)::INTEGER AS speed_class FROM scores)
SELECT target_id, forecast_ts, version, speed_class, speed_class >= 4 AS is_clear FROM classes
