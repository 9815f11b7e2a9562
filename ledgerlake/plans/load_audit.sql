-- Staged rows per batch and outcome against the original target.
WITH lookup AS (
    SELECT rec_sys_id AS system_id, mpi_tpc_prd_platform AS platform FROM platform_systems
    UNION ALL SELECT system_id, platform FROM system_overrides
), target_keys AS (
    SELECT DISTINCT account_number, map_id FROM person_master
    WHERE account_number IS NOT NULL AND map_id IS NOT NULL
), candidates AS (
    SELECT i.*, l.system_id,
        CASE WHEN t.account_number IS NULL THEN 'I' ELSE 'U' END AS change_operation
    FROM person_increments i
    LEFT JOIN lookup l ON l.platform = i.platform
    LEFT JOIN target_keys t ON t.account_number = i.account_number AND t.map_id = i.map_id
), staged AS (
    SELECT person_id, account_number, platform, code, map_id, start_date, system_id,
        change_operation, batch_id, insert_timestamp, insert_timestamp AS update_timestamp,
        CAST(1 AS INTEGER) AS rn
    FROM candidates
    QUALIFY ROW_NUMBER() OVER (PARTITION BY platform, account_number
        ORDER BY insert_timestamp DESC NULLS LAST, person_id DESC, system_id ASC NULLS LAST) = 1
), held AS (
    SELECT DISTINCT account_number, platform FROM person_master
    WHERE account_number IS NOT NULL AND platform IS NOT NULL
)
SELECT s.batch_id,
    CASE WHEN s.change_operation = 'U' AND h.account_number IS NOT NULL THEN 'updated'
         WHEN s.change_operation = 'U' THEN 'skipped_update'
         WHEN h.account_number IS NULL THEN 'inserted'
         ELSE 'skipped_insert' END AS outcome,
    COUNT(*) AS row_count
FROM staged s
LEFT JOIN held h ON h.account_number = s.account_number AND h.platform = s.platform
GROUP BY 1, 2
