WITH
-- include: series
done AS (SELECT 1)
SELECT m.road_id, hour(s.bucket_ts)::INTEGER AS hour_of_day, sum(s.vehicle_count)::BIGINT AS vehicles, sum(s.speed_sum)::BIGINT AS speed_sum,
       sum(s.speed_sum)::DOUBLE / sum(s.vehicle_count) AS mean_speed, count(DISTINCT s.bucket_ts::DATE)::BIGINT AS n_days
FROM series s JOIN monitors m USING (monitor_id) GROUP BY 1, 2
