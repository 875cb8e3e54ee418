WITH
-- include: series
-- include: anchors
-- include: vectors
done AS (SELECT 1)
SELECT target_id, anchor_ts, features, len(list_filter(features, lambda x: x <> -1.0))::INTEGER AS n_present FROM vec
