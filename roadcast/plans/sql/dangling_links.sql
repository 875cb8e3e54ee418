WITH slots AS (SELECT DISTINCT target_id, p.position::INTEGER AS position FROM monitor_links, range(0, 5) p(position)),
l AS (SELECT s.target_id, s.position, k.neighbor_id FROM slots s LEFT JOIN monitor_links k USING (target_id, position)),
c AS (
  SELECT *, CASE WHEN neighbor_id IS NULL THEN 'missing_position'
                 WHEN neighbor_id NOT IN (SELECT monitor_id FROM monitors) THEN 'unknown_neighbor' END AS problem
  FROM l
)
SELECT * FROM c WHERE problem IS NOT NULL
