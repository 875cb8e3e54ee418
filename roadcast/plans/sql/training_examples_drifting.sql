WITH
-- include: series
links AS (SELECT DISTINCT target_id, position, neighbor_id FROM monitor_links),
targets AS (SELECT DISTINCT target_id FROM monitor_links),
runs AS (SELECT target_id, r.i::INTEGER AS i FROM targets, range(3, 61) r(i)),
moments AS (
  SELECT target_id, i, j.j::INTEGER AS j,
         date_trunc('minute', TIMESTAMP '2026-03-10 18:00:00' + (-60 * i + i * j.j) * INTERVAL 1 SECOND) AS minute_ts,
         date_trunc('minute', TIMESTAMP '2026-03-10 18:00:00' + (-57 * i + 60) * INTERVAL 1 SECOND) AS label_ts
  FROM runs, range(0, 3) j(j)
),
vals AS (
  SELECT m.target_id, m.i, m.j * 5 + p.p AS slot, coalesce(se.avg_speed, -1.0) AS value
  FROM moments m CROSS JOIN range(0, 5) p(p)
  LEFT JOIN links l ON l.target_id = m.target_id AND l.position = p.p
  LEFT JOIN series se ON se.monitor_id = l.neighbor_id AND se.bucket_ts = m.minute_ts
),
vec AS (SELECT target_id, i, list(value ORDER BY slot) AS features FROM vals GROUP BY 1, 2),
lab AS (
  SELECT DISTINCT m.target_id, m.i, min(m.minute_ts) FILTER (WHERE m.j = 0) OVER (PARTITION BY m.target_id, m.i) AS anchor_ts, s.speed_class AS label
  FROM moments m JOIN series s ON s.monitor_id = m.target_id AND s.bucket_ts = m.label_ts
)
SELECT l.target_id, l.i, l.anchor_ts, v.features, l.label FROM lab l JOIN vec v USING (target_id, i)
