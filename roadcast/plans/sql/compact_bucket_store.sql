WITH
-- include: buckets
done AS (SELECT 1)
SELECT *, bucket_ts::DATE AS day FROM buckets
