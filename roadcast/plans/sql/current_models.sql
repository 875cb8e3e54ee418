WITH
-- include: models
done AS (SELECT 1)
SELECT * FROM current_models
