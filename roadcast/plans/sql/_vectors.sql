slots AS (SELECT a.target_id, a.anchor_ts, s.slot::INTEGER AS slot FROM anchors a, range(0, 15) s(slot)),
vals AS (
  SELECT sl.target_id, sl.anchor_ts, sl.slot, l.neighbor_id,
         sl.anchor_ts - (3 - sl.slot // 5) * INTERVAL 1 MINUTE AS minute_ts,
         coalesce(se.avg_speed, -1.0) AS value
  FROM slots sl
  LEFT JOIN links l ON l.target_id = sl.target_id AND l.position = sl.slot % 5
  LEFT JOIN series se ON se.monitor_id = l.neighbor_id AND se.bucket_ts = sl.anchor_ts - (3 - sl.slot // 5) * INTERVAL 1 MINUTE
),
vec AS (SELECT target_id, anchor_ts, list(value ORDER BY slot) AS features FROM vals GROUP BY 1, 2),
labels AS (
  SELECT a.target_id, a.anchor_ts, se.avg_speed AS label_speed, se.speed_class AS label
  FROM anchors a JOIN series se ON se.monitor_id = a.target_id AND se.bucket_ts = a.anchor_ts
),
examples AS (SELECT v.target_id, v.anchor_ts, v.features, l.label FROM vec v JOIN labels l USING (target_id, anchor_ts)),
split AS (
  SELECT *, (('0x' || substr(md5('11:' || target_id || ':' || epoch(anchor_ts)::BIGINT::VARCHAR), 1, 8))::BIGINT % 100) < 60 AS is_train
  FROM examples
),
