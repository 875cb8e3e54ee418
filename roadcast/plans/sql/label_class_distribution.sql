WITH
-- include: series
-- include: anchors
-- include: vectors
c AS (SELECT target_id, label, count(*)::BIGINT AS n_examples FROM examples GROUP BY 1, 2)
SELECT target_id, label, n_examples, n_examples / sum(n_examples) OVER (PARTITION BY target_id) AS share FROM c
