WITH
-- include: series
-- include: anchors
-- include: vectors
done AS (SELECT 1)
SELECT target_id, anchor_ts, label_speed, label FROM labels
