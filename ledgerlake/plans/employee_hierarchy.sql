-- Rows reachable from a root (NULL manager) by following reports downward.
WITH RECURSIVE reached(employee_id) AS (
    SELECT employee_id FROM staff WHERE manager_id IS NULL
    UNION
    SELECT s.employee_id FROM staff s JOIN reached r ON s.manager_id = r.employee_id
)
SELECT employee_id, manager_id, employee_name FROM staff
WHERE manager_id IS NULL OR manager_id IN (SELECT employee_id FROM reached)
