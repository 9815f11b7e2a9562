-- Versions kept with a one-day retention before 2025-01-01: the newest version and any
-- version whose successor was written after the cutoff.
WITH timed AS (
    SELECT * FROM record_versions WHERE version_ts IS NOT NULL
), nexts AS (
    SELECT t.*, (SELECT min(u.version_ts) FROM timed u WHERE u.id = t.id AND u.version_ts > t.version_ts) AS next_ts
    FROM timed t
)
SELECT id, data, created_at, version_ts FROM nexts
WHERE next_ts IS NULL OR next_ts > TIMESTAMP '2025-01-01 00:00:00' - INTERVAL 1 DAY
