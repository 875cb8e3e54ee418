SELECT kafka_partition, date_trunc('minute', kafka_ts AT TIME ZONE 'UTC') AS arrival_minute, count(*)::BIGINT AS n_rows,
       count(*) FILTER (WHERE value IS NULL)::BIGINT AS n_null_values, max(kafka_offset) AS max_offset
FROM traffic_records GROUP BY 1, 2
