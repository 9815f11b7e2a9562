-- Distinct record versions per calendar day and band of 1000 ids.
SELECT CAST(version_ts AS DATE) AS version_day,
    CAST(floor(id / 1000.0) * 1000 AS BIGINT) AS id_band,
    count(*) AS version_count
FROM (SELECT DISTINCT * FROM record_versions)
GROUP BY ALL
