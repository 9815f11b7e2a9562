-- All times moved by the gap between the newest version and the load time.
SELECT id, data, created_at + gap AS created_at, version_ts + gap AS version_ts
FROM record_versions,
    (SELECT COALESCE(TIMESTAMP '2025-01-01 12:00:00' - max(version_ts), INTERVAL 0 DAY) AS gap
     FROM record_versions)
