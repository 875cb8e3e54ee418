WITH r AS (
  SELECT DISTINCT request_id,
         regexp_replace(target_id, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS target_id,
         regexp_replace(as_of, '^[ \t\r\n\f\v]+|[ \t\r\n\f\v]+$', '', 'g') AS as_of
  FROM forecast_requests
),
p AS (
  SELECT *, CASE WHEN regexp_full_match(as_of, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(as_of, '%Y-%m-%d %H:%M:%S') END AS as_ts,
         target_id IN (SELECT target_id FROM monitor_links) AS known
  FROM r
),
c AS (
  SELECT *, CASE WHEN target_id IS NULL OR target_id = '' THEN 'no_target'
                 WHEN NOT coalesce(known, false) THEN 'unknown_target'
                 WHEN as_ts IS NULL THEN 'bad_time' END AS reason
  FROM p
)
SELECT request_id, target_id, as_ts, reason IS NULL AS valid, reason FROM c
