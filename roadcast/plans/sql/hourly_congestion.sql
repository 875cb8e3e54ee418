WITH
-- include: readings
h AS (
  SELECT monitor_id, date_trunc('hour', ts) AS hour_ts, sum(speed)::BIGINT AS speed_sum, count(*)::BIGINT AS vehicle_count
  FROM readings GROUP BY 1, 2
)
SELECT *, (speed_sum::FLOAT / vehicle_count::FLOAT)::DOUBLE AS avg_speed,
       least(10, floor((speed_sum::FLOAT / vehicle_count::FLOAT)::DOUBLE / 10))::INTEGER AS speed_class,
       least(10, floor((speed_sum::FLOAT / vehicle_count::FLOAT)::DOUBLE / 10)) >= 4 AS is_clear
FROM h
