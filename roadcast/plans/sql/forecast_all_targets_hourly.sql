WITH
-- include: series
-- include: models
links AS (SELECT DISTINCT target_id, position, neighbor_id FROM monitor_links),
asks AS (
  SELECT DISTINCT target_id, h.as_ts
  FROM monitor_links, (SELECT unnest(range(TIMESTAMP '2026-03-09 00:00:00', TIMESTAMP '2026-03-11 23:00:01', INTERVAL 1 HOUR)) AS as_ts) h
),
svals AS (
  SELECT a.target_id, a.as_ts, s.slot, coalesce(se.avg_speed, -1.0) AS value
  FROM asks a CROSS JOIN range(0, 15) s(slot)
  LEFT JOIN links l ON l.target_id = a.target_id AND l.position = s.slot % 5
  LEFT JOIN series se ON se.monitor_id = l.neighbor_id AND se.bucket_ts = a.as_ts - (3 - s.slot // 5) * INTERVAL 1 MINUTE
),
sfeat AS (SELECT target_id, as_ts, list(value ORDER BY slot) AS features FROM svals GROUP BY 1, 2),
fc AS (
  SELECT f.target_id, f.as_ts, m.version,
         CASE WHEN m.W IS NOT NULL THEN (list_position(list_transform(m.W, lambda wr: list_dot_product(wr, f.features)),
              list_max(list_transform(m.W, lambda wr: list_dot_product(wr, f.features)))) - 1)::INTEGER END AS speed_class
  FROM sfeat f LEFT JOIN matrices m USING (target_id)
)
SELECT target_id, as_ts, version, speed_class, speed_class >= 4 AS is_clear FROM fc
