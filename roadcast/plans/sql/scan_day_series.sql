WITH
-- include: series
done AS (SELECT 1)
SELECT monitor_id, bucket_ts, speed_sum, vehicle_count, avg_speed, speed_class, is_clear FROM series
WHERE monitor_id IN (SELECT neighbor_id FROM monitor_links WHERE target_id = '0005') AND bucket_ts::DATE = DATE '2026-03-10'
