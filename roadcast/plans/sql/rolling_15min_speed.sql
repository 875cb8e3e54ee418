WITH
-- include: congestion
done AS (SELECT 1)
SELECT a.monitor_id, a.bucket_ts, count(*)::BIGINT AS n_buckets, sum(b.vehicle_count)::BIGINT AS vehicles,
       sum(b.speed_sum)::DOUBLE / sum(b.vehicle_count) AS rolling_speed
FROM mc a JOIN mc b ON a.monitor_id = b.monitor_id AND b.bucket_ts BETWEEN a.bucket_ts - INTERVAL 14 MINUTE AND a.bucket_ts
GROUP BY 1, 2
