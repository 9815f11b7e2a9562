-- Increment rows failing validation, with the first failing check.
WITH platforms AS (
    SELECT mpi_tpc_prd_platform AS platform FROM platform_systems
    UNION SELECT platform FROM system_overrides
), checked AS (
    SELECT i.*,
        CASE WHEN i.account_number IS NULL OR i.platform IS NULL OR i.map_id IS NULL THEN 'null_key'
             WHEN NOT EXISTS (SELECT 1 FROM platforms p WHERE p.platform = i.platform) THEN 'unknown_platform'
             WHEN i.insert_timestamp IS NULL THEN 'null_timestamp' END AS reason
    FROM person_increments i
)
SELECT person_id, batch_id, account_number, platform, reason FROM checked WHERE reason IS NOT NULL
