WITH obj AS (
  SELECT kafka_partition, kafka_offset, value,
         CASE WHEN value IS NOT NULL AND json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object
  FROM traffic_records
)
SELECT kafka_partition, kafka_offset, is_object,
  CASE WHEN is_object AND json_type(value, '$.monitor_id') = 'VARCHAR' THEN json_extract_string(value, '$.monitor_id') END AS monitor_id,
  CASE WHEN is_object AND json_type(value, '$.speed') <> 'NULL' THEN json_extract_string(value, '$.speed') END AS speed_text,
  CASE WHEN is_object AND json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT') THEN json_extract(value, '$.ts')::BIGINT END AS event_ms
FROM obj
