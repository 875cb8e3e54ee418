WITH
-- include: readings
done AS (SELECT 1)
SELECT r.monitor_id, m.status, count(*)::BIGINT AS n_readings, min(r.ts) AS first_ts, max(r.ts) AS last_ts
FROM readings r JOIN monitors m USING (monitor_id) WHERE m.status IN ('retired', 'maintenance') GROUP BY 1, 2
