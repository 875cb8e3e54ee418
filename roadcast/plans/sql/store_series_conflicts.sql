WITH
-- include: store
done AS (SELECT 1)
SELECT key, field, count(*)::BIGINT AS n_writes, count(DISTINCT value)::BIGINT AS n_values,
       min(written_at) AS first_written, max(written_at) AS last_written, arg_max(value, (written_at, value)) AS final_value
FROM series_writes GROUP BY key, field HAVING count(DISTINCT value) >= 2
