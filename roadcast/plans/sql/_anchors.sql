links AS (SELECT DISTINCT target_id, position, neighbor_id FROM monitor_links),
targets AS (SELECT DISTINCT target_id FROM monitor_links),
anchors AS (
  SELECT target_id, i::INTEGER AS i, TIMESTAMP '2026-03-10 18:00:00' - (i - 3) * INTERVAL 1 MINUTE AS anchor_ts
  FROM targets, range(3, 61) r(i)
),
