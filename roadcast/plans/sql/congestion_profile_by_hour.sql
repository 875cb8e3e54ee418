WITH
-- include: congestion
done AS (SELECT 1)
SELECT monitor_id, hour(bucket_ts)::INTEGER AS hour_of_day, count(*)::BIGINT AS n_minutes,
       count(*) FILTER (WHERE NOT is_clear)::BIGINT AS n_congested, count(*) FILTER (WHERE NOT is_clear) / count(*) AS congested_share
FROM mc GROUP BY 1, 2
