-- Target after applying the staged increment: updates on (account, platform) keep the
-- account, platform and insert time; new (account, platform) inserts are appended.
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
), updates AS (
    SELECT * FROM staged WHERE change_operation = 'U'
)
SELECT
    CASE WHEN u.account_number IS NOT NULL THEN u.person_id ELSE t.person_id END AS person_id,
    t.account_number, t.platform,
    CASE WHEN u.account_number IS NOT NULL THEN u.code ELSE t.code END AS code,
    CASE WHEN u.account_number IS NOT NULL THEN u.map_id ELSE t.map_id END AS map_id,
    CASE WHEN u.account_number IS NOT NULL THEN u.start_date ELSE t.start_date END AS start_date,
    CASE WHEN u.account_number IS NOT NULL THEN u.system_id ELSE t.system_id END AS system_id,
    CASE WHEN u.account_number IS NOT NULL THEN u.change_operation ELSE t.change_operation END AS change_operation,
    CASE WHEN u.account_number IS NOT NULL THEN u.batch_id ELSE t.batch_id END AS batch_id,
    t.insert_timestamp,
    CASE WHEN u.account_number IS NOT NULL THEN u.update_timestamp ELSE t.update_timestamp END AS update_timestamp
FROM person_master t
LEFT JOIN updates u ON u.account_number = t.account_number AND u.platform = t.platform
UNION ALL
SELECT person_id, account_number, platform, code, map_id, start_date, system_id,
    change_operation, batch_id, insert_timestamp, update_timestamp
FROM staged s
WHERE change_operation = 'I' AND NOT EXISTS (
    SELECT 1 FROM person_master t
    WHERE t.account_number = s.account_number AND t.platform = s.platform)
