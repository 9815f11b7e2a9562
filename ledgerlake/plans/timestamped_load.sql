-- Every history row's id and data, stamped with the load time 2025-01-01 12:00.
SELECT id, data, TIMESTAMP '2025-01-01 12:00:00' AS created_at FROM record_versions
