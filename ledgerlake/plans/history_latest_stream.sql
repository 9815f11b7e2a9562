-- Current state of each record: newest version overall, ties to the greatest data.
SELECT id, data, created_at, version_ts FROM (SELECT DISTINCT * FROM record_versions)
WHERE version_ts IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY id
    ORDER BY version_ts DESC, data DESC NULLS LAST, created_at DESC NULLS LAST) = 1
