WITH
-- include: congestion
done AS (SELECT 1)
SELECT monitor_id, bucket_ts::DATE AS day, count(*)::BIGINT AS n_minutes, sum(vehicle_count)::BIGINT AS vehicles,
       sum(speed_sum)::BIGINT AS speed_sum, sum(speed_sum)::DOUBLE / sum(vehicle_count) AS mean_speed,
       min(avg_speed) AS min_minute_speed, max(avg_speed) AS max_minute_speed
FROM mc GROUP BY 1, 2
