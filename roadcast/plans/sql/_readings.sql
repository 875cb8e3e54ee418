rec AS (
  SELECT DISTINCT kafka_partition, kafka_offset, kafka_ts AT TIME ZONE 'UTC' AS kafka_ts, value FROM traffic_records
),
obj AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END AS is_object
  FROM rec
),
fld AS (
  SELECT *,
    CASE WHEN is_object AND json_type(value, '$.monitor_id') = 'VARCHAR' THEN json_extract_string(value, '$.monitor_id') END AS monitor_id,
    CASE WHEN is_object THEN json_type(value, '$.speed') END AS speed_type,
    CASE WHEN is_object AND json_type(value, '$.speed') <> 'NULL' THEN json_extract_string(value, '$.speed') END AS speed_text,
    CASE WHEN is_object AND json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT') THEN json_extract(value, '$.ts')::BIGINT END AS event_ms
  FROM obj
),
checked AS (
  SELECT *,
    CASE
      WHEN NOT is_object THEN 'not_json'
      WHEN monitor_id IS NULL THEN 'no_monitor'
      WHEN speed_text IS NULL THEN 'no_speed'
      WHEN NOT (speed_type IN ('VARCHAR', 'BIGINT', 'UBIGINT') AND regexp_full_match(speed_text, '[0-9]{1,9}')) THEN 'bad_speed'
    END AS reason
  FROM fld
),
readings AS (
  SELECT kafka_partition, kafka_offset, kafka_ts, monitor_id, speed_text::INTEGER AS speed,
         CASE WHEN event_ms IS NOT NULL THEN epoch_ms(event_ms) ELSE kafka_ts END AS ts,
         event_ms IS NOT NULL AS has_event_ts
  FROM checked WHERE reason IS NULL
),
