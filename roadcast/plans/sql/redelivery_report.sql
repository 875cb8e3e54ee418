WITH o AS (SELECT kafka_partition, kafka_offset, count(*) AS n FROM traffic_records GROUP BY 1, 2)
SELECT kafka_partition, sum(n)::BIGINT AS n_rows, count(*)::BIGINT AS n_records, count(*) FILTER (WHERE n > 1)::BIGINT AS n_redelivered,
       min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset, (max(kafka_offset) - min(kafka_offset) + 1 - count(*))::BIGINT AS n_missing
FROM o GROUP BY 1
