WITH
-- include: series
-- include: anchors
-- include: vectors
e AS (SELECT target_id, s.slot::INTEGER AS slot, features[s.slot + 1] = -1.0 AS missing FROM examples, range(0, 15) s(slot))
SELECT target_id, slot, slot % 5 AS position, slot // 5 AS moment, count(*)::BIGINT AS n_examples,
       count(*) FILTER (WHERE missing)::BIGINT AS n_missing, count(*) FILTER (WHERE missing) / count(*) AS missing_share
FROM e GROUP BY target_id, slot
