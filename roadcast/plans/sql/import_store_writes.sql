WITH
-- include: store
done AS (SELECT 1)
SELECT * FROM store_buckets
