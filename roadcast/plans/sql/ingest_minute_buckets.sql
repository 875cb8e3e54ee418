WITH
-- include: buckets
done AS (SELECT 1)
SELECT * FROM buckets
