-- include: series
-- include: anchors
-- include: vectors
-- include: models
scores AS (
  SELECT s.target_id, s.anchor_ts, s.label, s.is_train, m.version,
         list_transform(m.W, lambda wr: list_dot_product(wr, s.features)) AS z
  FROM split s JOIN matrices m USING (target_id)
),
pred AS (SELECT *, (list_position(z, list_max(z)) - 1)::INTEGER AS prediction FROM scores),
