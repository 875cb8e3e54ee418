-- include: buckets
-- include: store
combined AS (
  SELECT monitor_id, bucket_ts, speed_sum, vehicle_count, 'records' AS source FROM buckets
  UNION ALL
  SELECT s.monitor_id, s.bucket_ts, s.speed_sum, s.vehicle_count, 'store' AS source
  FROM store_buckets s ANTI JOIN buckets b ON s.monitor_id = b.monitor_id AND s.bucket_ts = b.bucket_ts
),
series AS (
  SELECT *, (speed_sum::FLOAT / vehicle_count::FLOAT)::DOUBLE AS avg_speed,
         least(10, floor((speed_sum::FLOAT / vehicle_count::FLOAT)::DOUBLE / 10))::INTEGER AS speed_class,
         least(10, floor((speed_sum::FLOAT / vehicle_count::FLOAT)::DOUBLE / 10)) >= 4 AS is_clear
  FROM combined
),
