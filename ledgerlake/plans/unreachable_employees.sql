-- Rows no root reaches: 'orphan' if some upward path ends at a missing id, else 'cycle'.
WITH RECURSIVE reached(employee_id) AS (
    SELECT employee_id FROM staff WHERE manager_id IS NULL
    UNION
    SELECT s.employee_id FROM staff s JOIN reached r ON s.manager_id = r.employee_id
), up(start_e, start_m, cur) AS (
    SELECT employee_id, manager_id, manager_id FROM staff
    WHERE manager_id IS NOT NULL AND manager_id NOT IN (SELECT employee_id FROM reached)
    UNION
    SELECT u.start_e, u.start_m, s.manager_id
    FROM up u JOIN staff s ON s.employee_id = u.cur WHERE s.manager_id IS NOT NULL
)
SELECT start_e AS employee_id, start_m AS manager_id,
    CASE WHEN bool_or(cur NOT IN (SELECT employee_id FROM staff)) THEN 'orphan' ELSE 'cycle' END AS reason
FROM up GROUP BY 1, 2
