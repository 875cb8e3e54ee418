WITH
-- include: readings
done AS (SELECT 1)
SELECT monitor_id, count(*)::BIGINT AS n_readings, min(ts) AS first_ts, max(ts) AS last_ts
FROM readings WHERE monitor_id NOT IN (SELECT monitor_id FROM monitors WHERE monitor_id IS NOT NULL) GROUP BY 1
