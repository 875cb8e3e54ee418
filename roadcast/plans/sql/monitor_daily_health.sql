WITH
-- include: readings
g AS (
  SELECT monitor_id, ts::DATE AS day, ts,
         (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY monitor_id, ts::DATE ORDER BY ts))) // 1000000 AS gap
  FROM readings
)
SELECT monitor_id, day, count(*)::BIGINT AS n_readings, count(DISTINCT date_trunc('minute', ts))::BIGINT AS n_minutes,
       min(ts) AS first_ts, max(ts) AS last_ts, max(gap)::BIGINT AS max_gap_seconds
FROM g GROUP BY 1, 2
