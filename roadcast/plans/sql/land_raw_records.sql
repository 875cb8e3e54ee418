SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts AT TIME ZONE 'UTC' AS kafka_ts, msg_key, value,
       (kafka_ts AT TIME ZONE 'UTC')::DATE AS arrival_date
FROM traffic_records
