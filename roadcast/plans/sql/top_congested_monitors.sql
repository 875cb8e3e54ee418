WITH
-- include: congestion
d AS (
  SELECT bucket_ts::DATE AS day, monitor_id, count(*) FILTER (WHERE NOT is_clear)::BIGINT AS n_congested, count(*)::BIGINT AS n_minutes
  FROM mc GROUP BY 1, 2 HAVING count(*) FILTER (WHERE NOT is_clear) >= 1
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_congested DESC, n_congested / n_minutes DESC, monitor_id) AS rank FROM d
)
SELECT day, rank::INTEGER AS rank, monitor_id, n_congested, n_minutes FROM r WHERE rank <= 10
