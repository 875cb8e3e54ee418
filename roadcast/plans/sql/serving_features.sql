WITH
-- include: series
-- include: requests
done AS (SELECT 1)
SELECT target_id, as_ts, anchor_ts, features FROM sfeat
