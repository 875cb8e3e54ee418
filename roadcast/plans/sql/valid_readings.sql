WITH
-- include: readings
done AS (SELECT 1)
SELECT kafka_partition, kafka_offset, kafka_ts, monitor_id, speed, ts, has_event_ts FROM readings
