WITH
-- include: readings
days AS (SELECT unnest([DATE '2026-03-09', DATE '2026-03-10', DATE '2026-03-11']) AS day),
heard AS (SELECT DISTINCT monitor_id, ts::DATE AS day FROM readings)
SELECT m.monitor_id, d.day, m.road_id
FROM monitors m, days d
WHERE m.status = 'active' AND NOT EXISTS (SELECT 1 FROM heard h WHERE h.monitor_id = m.monitor_id AND h.day = d.day)
