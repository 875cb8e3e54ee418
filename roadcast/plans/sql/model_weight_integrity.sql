WITH
raw AS (SELECT target_id, version, count(*) AS n_raw FROM model_weights GROUP BY 1, 2),
-- include: models
keys AS (
  SELECT target_id, version FROM model_versions WHERE model_path IS NOT NULL
  UNION
  SELECT target_id, version FROM integrity ANTI JOIN model_versions USING (target_id, version)
)
SELECT k.target_id, k.version, coalesce(i.n_classes, 0)::INTEGER AS n_classes, coalesce(i.n_rows, 0)::BIGINT AS n_rows,
       coalesce(i.bad_length, 0)::BIGINT AS bad_length, coalesce(r.n_raw - i.n_rows, 0)::BIGINT AS duplicate_rows,
       (k.target_id, k.version) IN (SELECT (target_id, version) FROM model_versions WHERE model_path IS NOT NULL)
         AND coalesce(i.n_classes, 0) = 11 AND coalesce(i.n_rows, 0) = 11 AND coalesce(i.bad_length, 0) = 0 AS usable
FROM keys k LEFT JOIN integrity i USING (target_id, version) LEFT JOIN raw r USING (target_id, version)
