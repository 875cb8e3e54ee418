WITH
-- include: congestion
done AS (SELECT 1)
SELECT m.road_id, date_trunc('hour', mc.bucket_ts) AS hour_ts, count(DISTINCT mc.monitor_id)::BIGINT AS n_monitors,
       count(*)::BIGINT AS n_minutes, sum(mc.vehicle_count)::BIGINT AS vehicles,
       count(*) FILTER (WHERE NOT mc.is_clear)::BIGINT AS n_congested, count(*) FILTER (WHERE NOT mc.is_clear) / count(*) AS congested_share
FROM mc JOIN monitors m USING (monitor_id) GROUP BY 1, 2
