-- include: series
links AS (SELECT DISTINCT target_id, position, neighbor_id FROM monitor_links),
grid AS (SELECT l.*, g.lag::INTEGER AS lag_minutes FROM links l CROSS JOIN range(0, 4) g(lag)),
pairs AS (
  SELECT g.target_id, g.position, g.neighbor_id, g.lag_minutes, t.avg_speed AS x, n.avg_speed AS y
  FROM grid g
  JOIN series t ON t.monitor_id = g.target_id
  JOIN series n ON n.monitor_id = g.neighbor_id AND n.bucket_ts = t.bucket_ts - g.lag_minutes * INTERVAL 1 MINUTE
),
agg AS (
  SELECT target_id, position, neighbor_id, lag_minutes, count(*) AS n, corr(x, y) AS r, var_pop(x) AS vx, var_pop(y) AS vy
  FROM pairs GROUP BY 1, 2, 3, 4
),
correlations AS (
  SELECT g.target_id, g.position, g.neighbor_id, g.lag_minutes, coalesce(a.n, 0)::BIGINT AS n_pairs,
         CASE WHEN coalesce(a.n, 0) >= 3 AND a.vx > 0 AND a.vy > 0 THEN a.r END AS corr
  FROM grid g LEFT JOIN agg a USING (target_id, position, neighbor_id, lag_minutes)
),
