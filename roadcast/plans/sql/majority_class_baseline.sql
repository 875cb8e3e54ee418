WITH
-- include: series
-- include: anchors
-- include: vectors
tc AS (SELECT target_id, label, count(*) AS n FROM split WHERE is_train GROUP BY 1, 2),
maj AS (SELECT target_id, arg_max(label, (n, -label)) AS majority_class FROM tc GROUP BY 1)
SELECT s.target_id, m.majority_class, count(*)::BIGINT AS n_test, avg((s.label = m.majority_class)::INTEGER) AS baseline_accuracy
FROM split s JOIN maj m USING (target_id) WHERE NOT s.is_train GROUP BY 1, 2
