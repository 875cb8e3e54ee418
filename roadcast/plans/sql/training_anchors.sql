WITH
-- include: anchors
done AS (SELECT 1)
SELECT target_id, i, anchor_ts FROM anchors
