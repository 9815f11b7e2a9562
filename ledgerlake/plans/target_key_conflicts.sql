-- (account_number, platform) held by more than one target row.
SELECT account_number, platform, COUNT(*) AS row_count, list(person_id ORDER BY person_id) AS person_ids
FROM person_master WHERE account_number IS NOT NULL
GROUP BY 1, 2 HAVING COUNT(*) > 1
