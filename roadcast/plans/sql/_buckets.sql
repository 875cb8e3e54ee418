-- include: readings
buckets AS (
  SELECT monitor_id, date_trunc('minute', ts) AS bucket_ts, sum(speed)::BIGINT AS speed_sum, count(*)::BIGINT AS vehicle_count
  FROM readings GROUP BY 1, 2
),
