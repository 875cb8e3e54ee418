WITH r AS (
  SELECT kafka_partition, kafka_ts AT TIME ZONE 'UTC' AS ts, make_timestamp(epoch_us(kafka_ts) // 5000000 * 5000000) AS batch_start FROM traffic_records
),
m AS (
  SELECT batch_start, kafka_partition, max(max(ts)) OVER (PARTITION BY kafka_partition ORDER BY batch_start) AS partition_ts
  FROM r GROUP BY batch_start, kafka_partition
),
grid AS (SELECT * FROM (SELECT DISTINCT batch_start FROM r), (SELECT DISTINCT kafka_partition FROM r)),
held AS (
  SELECT g.batch_start, g.kafka_partition, m.partition_ts, max(m.partition_ts) OVER (PARTITION BY g.batch_start) AS newest_ts
  FROM grid g ASOF JOIN m ON g.kafka_partition = m.kafka_partition AND g.batch_start >= m.batch_start
)
SELECT *, (epoch_us(newest_ts) - epoch_us(partition_ts)) / 1e6 AS lag_seconds FROM held
