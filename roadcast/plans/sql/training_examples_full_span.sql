WITH
-- include: series
links AS (SELECT DISTINCT target_id, position, neighbor_id FROM monitor_links),
targets AS (SELECT DISTINCT target_id FROM monitor_links),
anchors AS (
  SELECT t.target_id, s.bucket_ts AS anchor_ts, s.speed_class AS label
  FROM targets t JOIN series s ON s.monitor_id = t.target_id
  WHERE s.bucket_ts BETWEEN TIMESTAMP '2026-03-06 00:00:00' AND TIMESTAMP '2026-03-11 23:59:00'
),
slots AS (SELECT a.target_id, a.anchor_ts, a.label, s.slot::INTEGER AS slot FROM anchors a, range(0, 15) s(slot)),
vals AS (
  SELECT sl.target_id, sl.anchor_ts, sl.label, sl.slot, coalesce(se.avg_speed, -1.0) AS value
  FROM slots sl
  LEFT JOIN links l ON l.target_id = sl.target_id AND l.position = sl.slot % 5
  LEFT JOIN series se ON se.monitor_id = l.neighbor_id AND se.bucket_ts = sl.anchor_ts - (3 - sl.slot // 5) * INTERVAL 1 MINUTE
)
SELECT target_id, anchor_ts, list(value ORDER BY slot) AS features, label FROM vals GROUP BY target_id, anchor_ts, label
