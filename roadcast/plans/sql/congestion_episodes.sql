WITH
-- include: congestion
o AS (
  SELECT *, lag(is_clear) OVER w AS prev_clear, lag(bucket_ts) OVER w AS prev_ts
  FROM mc WINDOW w AS (PARTITION BY monitor_id ORDER BY bucket_ts)
),
s AS (
  SELECT *, CASE WHEN NOT is_clear AND NOT coalesce(prev_clear = false AND bucket_ts - prev_ts <= INTERVAL 2 MINUTE, false) THEN 1 ELSE 0 END AS start
  FROM o
),
e AS (SELECT *, sum(start) OVER (PARTITION BY monitor_id ORDER BY bucket_ts ROWS UNBOUNDED PRECEDING) AS episode FROM s)
SELECT monitor_id, min(bucket_ts) AS start_ts, max(bucket_ts) + INTERVAL 1 MINUTE AS end_ts, count(*)::BIGINT AS n_minutes,
       sum(vehicle_count)::BIGINT AS vehicles, min(avg_speed) AS min_avg_speed
FROM e WHERE NOT is_clear GROUP BY monitor_id, episode
