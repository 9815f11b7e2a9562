-- Records added or changed between their states at 2024-03-31 and 2024-06-30.
WITH s1 AS (
    SELECT id, data FROM (SELECT DISTINCT * FROM record_versions)
    WHERE version_ts IS NOT NULL AND version_ts <= TIMESTAMP '2024-03-31 00:00:00'
    QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY version_ts DESC, data DESC NULLS LAST) = 1
), s2 AS (
    SELECT id, data, version_ts FROM (SELECT DISTINCT * FROM record_versions)
    WHERE version_ts IS NOT NULL AND version_ts <= TIMESTAMP '2024-06-30 00:00:00'
    QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY version_ts DESC, data DESC NULLS LAST) = 1
)
SELECT s2.id, CASE WHEN s1.id IS NULL THEN 'added' ELSE 'changed' END AS change,
    s1.data AS data_before, s2.data AS data_after, s2.version_ts AS version_ts_after
FROM s2 LEFT JOIN s1 ON s1.id = s2.id
WHERE s1.id IS NULL OR s1.data IS DISTINCT FROM s2.data
