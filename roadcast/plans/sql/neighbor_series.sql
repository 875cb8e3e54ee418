WITH
-- include: series
done AS (SELECT 1)
SELECT l.target_id, l.position, l.neighbor_id, s.bucket_ts, s.avg_speed
FROM (SELECT DISTINCT target_id, position, neighbor_id FROM monitor_links) l JOIN series s ON s.monitor_id = l.neighbor_id
