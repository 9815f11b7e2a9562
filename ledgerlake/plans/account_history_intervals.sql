-- Validity intervals per account and platform: one version per time, repeated states dropped.
WITH versions AS (
    SELECT account_number, platform, COALESCE(update_timestamp, insert_timestamp) AS valid_from,
        person_id, code, map_id, start_date, batch_id, 0 AS incremental
    FROM person_master
    UNION ALL
    SELECT account_number, platform, insert_timestamp, person_id, code, map_id, start_date, batch_id, 1
    FROM person_increments
), single AS (
    SELECT * FROM versions
    WHERE account_number IS NOT NULL AND platform IS NOT NULL AND valid_from IS NOT NULL
    QUALIFY ROW_NUMBER() OVER (PARTITION BY account_number, platform, valid_from
        ORDER BY incremental DESC, person_id DESC) = 1
), compared AS (
    SELECT *, ROW_NUMBER() OVER w AS place, LAG(code) OVER w AS code_before,
        LAG(map_id) OVER w AS map_before, LAG(start_date) OVER w AS start_before
    FROM single WINDOW w AS (PARTITION BY account_number, platform ORDER BY valid_from)
)
SELECT account_number, platform, valid_from,
    LEAD(valid_from) OVER (PARTITION BY account_number, platform ORDER BY valid_from) AS valid_to,
    person_id, code, map_id, start_date, batch_id
FROM compared
WHERE place = 1 OR code IS DISTINCT FROM code_before OR map_id IS DISTINCT FROM map_before
    OR start_date IS DISTINCT FROM start_before
