WITH RECURSIVE
-- include: series
links AS (SELECT DISTINCT target_id, position, neighbor_id FROM monitor_links WHERE neighbor_id <> target_id),
cong AS (SELECT monitor_id, bucket_ts FROM series WHERE NOT is_clear),
e AS (
  SELECT DISTINCT c1.bucket_ts, l.target_id AS a, l.neighbor_id AS b
  FROM links l JOIN cong c1 ON c1.monitor_id = l.target_id JOIN cong c2 ON c2.monitor_id = l.neighbor_id AND c2.bucket_ts = c1.bucket_ts
),
ue AS (SELECT bucket_ts, a, b FROM e UNION SELECT bucket_ts, b, a FROM e),
reach(bucket_ts, src, dst) AS (
  SELECT bucket_ts, a, a FROM ue
  UNION
  SELECT r.bucket_ts, r.src, u.b FROM reach r JOIN ue u ON u.bucket_ts = r.bucket_ts AND u.a = r.dst
),
comp AS (SELECT bucket_ts, src AS monitor_id, min(dst) AS segment_id FROM reach GROUP BY 1, 2)
SELECT bucket_ts, monitor_id, segment_id, count(*) OVER (PARTITION BY bucket_ts, segment_id) AS size FROM comp
