WITH
-- include: series
done AS (SELECT 1)
SELECT monitor_id, bucket_ts, speed_sum, vehicle_count, avg_speed, speed_class, is_clear, source FROM series
