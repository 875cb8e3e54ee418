WITH
-- include: readings
w AS (
  SELECT monitor_id, speed,
         to_timestamp(floor(epoch_us(ts) / 10000000) * 10 - k * 10) AT TIME ZONE 'UTC' AS window_start
  FROM readings, (SELECT unnest([0, 1]) AS k)
),
t AS (
  SELECT monitor_id, window_start + INTERVAL 20 SECOND AS window_end, sum(speed)::BIGINT AS speed_sum, count(*)::BIGINT AS vehicle_count
  FROM w GROUP BY 1, 2
)
SELECT monitor_id, date_trunc('minute', window_end) AS bucket_ts,
       arg_max(speed_sum, window_end) AS speed_sum, arg_max(vehicle_count, window_end) AS vehicle_count, max(window_end) AS window_end
FROM t GROUP BY 1, 2
