WITH
-- include: readings
l AS (SELECT *, (epoch_us(kafka_ts) - epoch_us(ts)) / 1000000.0 AS lateness_seconds FROM readings WHERE has_event_ts)
SELECT kafka_partition, kafka_offset, monitor_id, ts, kafka_ts, lateness_seconds,
       CASE WHEN lateness_seconds < 0 THEN 'early' ELSE 'late' END AS kind
FROM l WHERE lateness_seconds > 60 OR lateness_seconds < 0
