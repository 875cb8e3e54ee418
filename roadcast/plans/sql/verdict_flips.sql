WITH
-- include: congestion
done AS (SELECT 1)
SELECT b.monitor_id, b.bucket_ts, a.is_clear AS from_clear, b.is_clear AS to_clear, a.avg_speed AS speed_before, b.avg_speed AS speed_after
FROM mc b JOIN mc a ON a.monitor_id = b.monitor_id AND a.bucket_ts = b.bucket_ts - INTERVAL 1 MINUTE
WHERE a.is_clear <> b.is_clear
