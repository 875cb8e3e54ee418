WITH
-- include: series
-- include: anchors
-- include: vectors
done AS (SELECT 1)
SELECT target_id, count(*) FILTER (WHERE is_train)::BIGINT AS n_train, count(*) FILTER (WHERE NOT is_train)::BIGINT AS n_test,
       count(*) FILTER (WHERE is_train) > 0 AND count(*) FILTER (WHERE NOT is_train) > 0 AS trainable
FROM split GROUP BY target_id
