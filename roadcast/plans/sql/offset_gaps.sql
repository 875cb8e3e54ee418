WITH s AS (SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts AT TIME ZONE 'UTC' AS kafka_ts FROM traffic_records),
n AS (
  SELECT *, lead(kafka_offset) OVER w AS next_offset, lead(kafka_ts) OVER w AS next_ts
  FROM s WINDOW w AS (PARTITION BY kafka_partition ORDER BY kafka_offset)
)
SELECT kafka_partition, kafka_offset + 1 AS gap_start, next_offset - 1 AS gap_end, next_offset - kafka_offset - 1 AS n_missing,
       kafka_ts AS before_ts, next_ts AS after_ts
FROM n WHERE next_offset > kafka_offset + 1
