req AS (
  SELECT DISTINCT request_id,
         regexp_replace(target_id, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS target_id,
         regexp_replace(as_of, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS as_of
  FROM forecast_requests
),
valid AS (
  SELECT request_id, target_id, try_strptime(as_of, '%Y-%m-%d %H:%M:%S') AS as_ts FROM req
  WHERE target_id IN (SELECT target_id FROM monitor_links) AND target_id <> ''
    AND regexp_full_match(as_of, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(as_of, '%Y-%m-%d %H:%M:%S') IS NOT NULL
),
links AS (SELECT DISTINCT target_id, position, neighbor_id FROM monitor_links),
asks AS (SELECT DISTINCT target_id, as_ts, date_trunc('minute', as_ts) AS anchor_ts FROM valid),
svals AS (
  SELECT a.target_id, a.as_ts, a.anchor_ts, s.slot, coalesce(se.avg_speed, -1.0) AS value
  FROM asks a CROSS JOIN range(0, 15) s(slot)
  LEFT JOIN links l ON l.target_id = a.target_id AND l.position = s.slot % 5
  LEFT JOIN series se ON se.monitor_id = l.neighbor_id AND se.bucket_ts = a.anchor_ts - (3 - s.slot // 5) * INTERVAL 1 MINUTE
),
sfeat AS (SELECT target_id, as_ts, anchor_ts, list(value ORDER BY slot) AS features FROM svals GROUP BY 1, 2, 3),
