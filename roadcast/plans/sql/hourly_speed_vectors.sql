WITH
-- include: series
h AS (SELECT monitor_id, date_trunc('hour', bucket_ts) AS hour_ts, minute(bucket_ts) AS k, avg_speed, vehicle_count FROM series),
g AS (
  SELECT monitor_id, hour_ts, map_from_entries(list((k, avg_speed))) AS by_minute,
         count(*)::INTEGER AS n_present, sum(vehicle_count)::BIGINT AS vehicles
  FROM h GROUP BY 1, 2
)
SELECT monitor_id, hour_ts,
       list_transform(range(0, 60), lambda m: coalesce(by_minute[m], -1.0)) AS speeds, n_present, vehicles
FROM g
