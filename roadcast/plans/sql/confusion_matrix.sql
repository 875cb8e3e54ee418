WITH
-- include: scored
done AS (SELECT 1)
SELECT target_id, label, prediction, count(*)::BIGINT AS n FROM pred WHERE NOT is_train GROUP BY 1, 2, 3
