-- State of each record at 2024-06-30 00:00: newest version at or before it, ties to
-- the greatest data (NULL lowest).
SELECT id, data, created_at, version_ts FROM (SELECT DISTINCT * FROM record_versions)
WHERE version_ts IS NOT NULL AND version_ts <= TIMESTAMP '2024-06-30 00:00:00'
QUALIFY ROW_NUMBER() OVER (PARTITION BY id
    ORDER BY version_ts DESC, data DESC NULLS LAST, created_at DESC NULLS LAST) = 1
