-- include: buckets
mc AS (
  SELECT *, (speed_sum::FLOAT / vehicle_count::FLOAT)::DOUBLE AS avg_speed,
         least(10, floor((speed_sum::FLOAT / vehicle_count::FLOAT)::DOUBLE / 10))::INTEGER AS speed_class,
         least(10, floor((speed_sum::FLOAT / vehicle_count::FLOAT)::DOUBLE / 10)) >= 4 AS is_clear
  FROM buckets
),
