WITH
-- include: readings
done AS (SELECT 1)
SELECT kafka_partition, kafka_offset, kafka_ts, value, reason FROM checked WHERE reason IS NOT NULL
