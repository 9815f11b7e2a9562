-- Platform lookup: derived prefix and sign per system, extra mappings appended.
SELECT rec_sys_id AS system_id, mpi_tpc_prd_platform AS platform,
    CAST(rec_sys_id AS BIGINT) * 1000000000 AS account_prefix, CAST(1 AS BIGINT) AS account_sign
FROM platform_systems
UNION ALL
SELECT system_id, platform, account_prefix, account_sign FROM system_overrides
