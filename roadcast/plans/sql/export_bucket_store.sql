WITH
-- include: buckets
done AS (SELECT 1)
SELECT strftime(bucket_ts, '%Y%m%d') || '_' || monitor_id AS key, strftime(bucket_ts, '%H%M') AS field,
       speed_sum::VARCHAR || '-' || vehicle_count::VARCHAR AS value
FROM buckets
